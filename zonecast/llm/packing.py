"""Packing token sequences into windows of several lengths.

Documents are routed to context-size tiers: whole long windows are cut off
first, and the rest goes to the smallest tier that holds it. Each tier fills its
windows to the last token. What stays open at the end of a partition fills the
gap of the long window, from long to short, and ends in windows whose lengths are
powers of two, so no window needs padding. Windows of one tier are dealt to step
groups that hold equally many tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from zonecast.llm.texts import bounded_slices

TIERS = (1024, 512, 256, 128)
STEP_TOKENS = 16_384
END_ID = 0
CACHED_WORDS = 700_000
OUT_BYTES = 4 << 20
RANKED_WORD = 200
# How byte-level vocabularies split a text before they merge bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_FIELDS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "window", "step_group", "ids"]
SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, window long, step_group long, ids binary"
)


def ranked_encoding(model: dict, special: set[str]):
    """A byte-level model as ranks, which encode new words about three times as fast.

    None if ids do not follow the order of the merges, as ranks need.
    """
    import tiktoken

    vocabulary = {token: i for token, i in model["vocab"].items() if token not in special}
    merged = [vocabulary.get("".join(m) if isinstance(m, list) else m.replace(" ", "")) for m in model["merges"]]
    if model.get("ignore_merges") or None in merged or merged != sorted(set(merged)) or len(vocabulary) != 256 + len(merged):
        return None
    # Visible Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(visible))
    byte = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}
    return tiktoken.Encoding("ranked", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


class TokenEncoder:
    """Texts to token ids, as little-endian unsigned 32-bit integers.

    Byte-level vocabularies always start a new piece at a space before a visible
    character. For them every such word is encoded once and remembered, by ranks
    unless it is very long. Texts that spell out a special token, and all texts of
    other vocabularies, are encoded as a whole.
    """

    _loose = re.compile(r" (?=\s|\Z)")
    _word = re.compile(r"(?= \S)")

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        pre = spec.get("pre_tokenizer") or {}
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level vocabulary writes each byte of a token as one character.
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = len(token)
        self.by_word = (
            pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and pre.get("use_regex", True)
            and not spec.get("normalizer") and all(t["special"] for t in spec.get("added_tokens") or [])
            and np.count_nonzero(self.sizes == 1) >= 256
        )
        self.special = {t["content"] for t in spec.get("added_tokens") or []}
        self.ranked = ranked_encoding(spec["model"], self.special) if self.by_word else None
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one text and cut its ids at the words' ends."""
        if self.ranked:
            # The splitter of the ranked encoding cannot take endless runs of one kind.
            self.known.update((w, self._encode(w).tobytes()) for w in words if len(w) > RANKED_WORD)
            words = [w for w in words if len(w) <= RANKED_WORD]
            ids = np.array(self.ranked.encode_ordinary("".join(words)), "<u4")
        else:
            ids = self._encode("".join(words))
        ends = np.cumsum([len(w.encode()) for w in words])
        cuts = (4 * (np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1)).tolist()
        joined = ids.tobytes()
        self.known.update(zip(words, (joined[a:b] for a, b in zip([0, *cuts], cuts))))

    def __call__(self, text: str) -> bytes:
        if not self.by_word or any(token in text for token in self.special):
            return self._encode(text).tobytes()
        if "\0" in text or self._loose.search(text):
            first, *words = self._word.split(text)
        else:
            # Every space starts a word here, and a plain split is faster.
            first, *words = text.replace(" ", "\0 ").split("\0")
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        if new := list(set(words).difference(self.known)):
            self._learn(new)
        return self._encode(first).tobytes() + b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> TokenEncoder:
    """One encoder for all tasks of a Python worker, so that its words stay known."""
    return TokenEncoder(tokenizer_json)


class TierPacker:
    """Packs the documents of one partition; rows come out as windows fill up."""

    def __init__(self, tiers: Sequence[int], first_id: int, step_tokens: int):
        self.tiers, self.step_tokens = sorted(tiers, reverse=True), step_tokens
        self.open: dict[int, list[tuple]] = {t: [] for t in self.tiers}
        self.fill = dict.fromkeys(self.tiers, 0)
        self.next_id = self.next_group = first_id
        self.groups: dict[int, tuple[int, int]] = {}

    def _close(self, window: int, pieces: list[tuple]) -> Iterator[tuple]:
        group, tokens = self.groups.get(window, (0, self.step_tokens))
        if tokens >= self.step_tokens:
            group, tokens, self.next_group = self.next_group, 0, self.next_group + 1
        self.groups[window] = group, tokens + window
        offset = 0
        for doc_id, start, length, total, ids in pieces:
            yield doc_id, start, length, total, self.next_id, offset, window, group, ids
            offset += length
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        total, start, top = len(ids) // 4, 0, self.tiers[0]
        while total - start >= top:
            yield from self._close(top, [(doc_id, start, top, total, ids[4 * start : 4 * (start + top)])])
            start += top
        tier = min((t for t in self.tiers if t >= total - start), default=top)
        while start < total:
            length = min(total - start, tier - self.fill[tier])
            self.open[tier].append((doc_id, start, length, total, ids[4 * start : 4 * (start + length)]))
            self.fill[tier] += length
            start += length
            if self.fill[tier] == tier:
                yield from self._close(tier, self.open[tier])
                self.open[tier], self.fill[tier] = [], 0

    def finish(self) -> Iterator[tuple]:
        """Fill the open long window from the shorter tiers, then smaller and smaller ones."""
        pieces = [p for tier in self.tiers for p in self.open[tier]][::-1]
        left = sum(self.fill.values())
        while left:
            window = min(self.tiers[0], 1 << left.bit_length() - 1)
            chosen, room = [], window
            while room:
                doc_id, start, length, total, ids = pieces.pop()
                if length > room:
                    pieces.append((doc_id, start + room, length - room, total, ids[4 * room :]))
                    length, ids = room, ids[: 4 * room]
                chosen.append((doc_id, start, length, total, ids))
                room -= length
            yield from self._close(window, chosen)
            left -= window


def pack_documents(
    docs: DataFrame, tokenizer_path: str, tiers: Sequence[int] = TIERS, step_tokens: int = STEP_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Tokenise whole texts and pack them into windows without padding.

    ``tiers`` are powers of two, the largest being the context size. Each
    document is its ids followed by ``end_id``. Returns one row per piece: doc_id,
    start (ids of the document before it), length, doc_tokens, sequence_id, offset
    in the sequence, window (its length), step_group, and the piece's ids as
    little-endian unsigned 32-bit integers. A null text counts as empty, and
    repeated rows are packed as often as they occur. The tokenizer file is read on
    the driver and sent to the executors.
    """
    if any(t < 1 or t & (t - 1) for t in tiers):
        raise ValueError("tiers must be powers of two")
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder(spec.value)
        packer = TierPacker(tiers, TaskContext.get().partitionId() << 40, step_tokens)
        end, rows, held = end_id.to_bytes(4, "little"), [], 0
        for batch in batches:
            for part in bounded_slices(batch, "text"):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    for row in packer.add(doc_id, encode(text or "") + end):
                        rows.append(row)
                        held += len(row[-1]) + 100
                        if held > OUT_BYTES:
                            yield _batch(rows)
                            rows, held = [], 0
        yield _batch([*rows, *packer.finish()])

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_FIELDS)
    kinds = [pa.int64()] * (len(_FIELDS) - 1) + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], _FIELDS)
