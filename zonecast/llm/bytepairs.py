"""Byte-level BPE encoding and decoding over whole Arrow batches.

Texts are split without regular expressions. Every code point belongs to a class,
and a class is a step of a small automaton: a function from what the open piece
accepts before the character to what it accepts after it. Such functions compose
to functions of the same kind, so their running composition, an associative scan,
gives the state at every character of a batch at once, and with it the places
where pieces start. Equal pieces are merged once and remembered. Every token keeps
its byte offset, by which decoding writes all tokens to their places at once.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from zonecast.llm.texts import bounded_slices, utf8

BATCH_TEXT = 1 << 20
CACHED_BYTES = 48 << 20
LONG_PIECE = 64

# Classes of code points; the letters of contractions have classes of their own.
OTHER, LETTER, NUMBER, BLANK, SPACE, MARK = range(6)
_SINGLE, _PAIRS = "stmd", ("re", "ve", "ll")
# Steps: the classes above, what looking ahead tells about blanks and marks, and
# the begin of a text, where nothing is open.
STAY, SHORT, LONG, TAIL, BEGIN = 6, 7, 8, 9, 10
# States: what the open piece still accepts. LEFT_1 and LEFT_2 count the letters
# that a contraction still takes, JOINED follows the space before a visible run.
NOTHING, LETTERS, NUMBERS, OTHERS, BLANKS, JOINED, LEFT_1, LEFT_2 = range(8)


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece starts, for every step and state."""
    following, starts = np.zeros((11, 8), np.uint8), np.ones((11, 8), bool)
    runs = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, MARK: OTHERS, STAY: BLANKS}
    for step in range(BEGIN):
        for state in range(8):
            if state in (LEFT_1, LEFT_2):
                following[step, state], starts[step, state] = (NOTHING if state == LEFT_1 else LEFT_1), False
            elif step in runs:
                run = runs[step]
                following[step, state] = run
                starts[step, state] = state != run and not (state == JOINED and run != BLANKS)
            elif step in (SHORT, LONG):
                # An apostrophe continues a run of other characters before it opens a contraction.
                inside = state in (OTHERS, JOINED)
                following[step, state] = OTHERS if inside else (LEFT_1 if step == SHORT else LEFT_2)
                starts[step, state] = not inside
            elif step == SPACE:  # the last space before a visible character joins it
                following[step, state] = JOINED
            elif step == BLANK:  # another last blank before a visible character stands alone
                following[step, state] = NOTHING
            else:  # TAIL: the last blanks of a text end with it
                following[step, state], starts[step, state] = NOTHING, state != BLANKS
    return following, starts


@lru_cache(maxsize=1)
def _monoid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The functions that steps compose to: their values, the composition table
    (first, then second) and the function of every step."""
    following, _ = _steps()
    known = {tuple(range(8)): 0}
    queue = [tuple(range(8))]
    steps = [tuple(map(int, row)) for row in following]
    for f in queue:
        for step in steps:
            g = tuple(step[s] for s in f)
            if g not in known:
                known[g] = len(queue)
                queue.append(g)
    values = np.array(queue, np.uint8)
    composed = np.array([[known[tuple(int(b[s]) for s in a)] for b in values] for a in values], np.uint16)
    return values, composed, np.array([known[s] for s in steps], np.uint16)


def _scan(functions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """Running composition: entry i composes functions 0 to i.

    Rows of a square layout are scanned side by side, then joined by a scan of
    their totals.
    """
    size = len(functions)
    if size < 256:
        out = functions.copy()
        for i in range(1, size):
            out[i] = composed[out[i - 1], out[i]]
        return out
    width = min(1024, int(size**0.5))
    rows = -(-size // width)
    table = np.zeros(rows * width, np.uint16)  # 0 is the function that changes nothing
    table[:size] = functions
    table = np.ascontiguousarray(table.reshape(rows, width).T)
    flat, count = composed.ravel(), np.uint32(len(composed))
    for i in range(1, width):
        table[i] = flat[table[i - 1] * count + table[i]]
    before = np.zeros(rows, np.uint16)
    before[1:] = _scan(table[-1, :-1].copy(), composed)
    return flat[before[None, :] * count + table].T.ravel()[:size]


def code_point_classes() -> np.ndarray:
    """Class of every code point, by the character tables of the tokenizer library.

    An encoding whose pieces are only the letters (or numbers, or blanks) of a text
    returns just these, so both libraries agree on every version of Unicode.
    """
    import tiktoken

    singles = {bytes([i]): i for i in range(256)}
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    every = "".join(map(chr, points))
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", BLANK)):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=singles, special_tokens={}).encode_ordinary(every)
        classes[np.frombuffer(bytes(found).decode().encode("utf-32-le"), "<u4")] = kind
    classes[ord(" ")], classes[ord("'")] = SPACE, MARK
    return classes


def piece_starts(points: np.ndarray, text_starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pieces start in an array of code points that holds several texts.

    ``text_starts`` are the places of the first characters of non-empty texts.
    """
    size = len(points)
    if not size:
        return np.zeros(0, np.int64)
    values, composed, step_functions = _monoid()
    following, starts = _steps()
    kind = classes[points]
    first = np.zeros(size + 1, bool)
    first[text_starts] = True
    first[size] = True
    step = kind.copy()
    blank = (kind == BLANK) | (kind == SPACE)
    stays = np.zeros(size, bool)
    stays[:-1] = blank[:-1] & (blank[1:] & ~first[1:-1])
    step[stays] = STAY
    step[blank & first[1:]] = TAIL
    marks = np.flatnonzero(kind == MARK)
    if len(marks):
        ended = np.cumsum(first)

        def letter(ahead: int) -> np.ndarray:
            place = np.minimum(marks + ahead, size)
            inside = (place < size) & (ended[np.minimum(place, size - 1)] == ended[marks])
            return np.where(inside, points[np.minimum(place, size - 1)], 0)

        one, two = letter(1), letter(2)
        step[marks[np.isin(one, [ord(c) for c in _SINGLE])]] = SHORT
        for a, b in _PAIRS:
            step[marks[(one == ord(a)) & (two == ord(b))]] = LONG
    functions = step_functions[step]
    functions[text_starts] = composed[step_functions[BEGIN], functions[text_starts]]
    states = np.empty(size, np.uint8)
    states[0] = NOTHING
    states[1:] = values[_scan(functions, composed)[:-1], NOTHING]
    states[text_starts] = NOTHING
    return np.flatnonzero(starts[step, states])


class TokenBytes:
    """The bytes of every token of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values(), default=0) + 1
        self.lengths = np.zeros(self.size, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.places = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), np.uint8)

    def decode(self, ids: np.ndarray, offsets: np.ndarray, size: int) -> bytes:
        """The bytes of tokens that lie at the given offsets of ``size`` bytes."""
        return self.bytes[np.repeat(self.places[ids] - offsets, self.lengths[ids]) + np.arange(size)].tobytes()


class PairMerger(TokenBytes):
    """Ids of byte strings by ranked pair merging."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(ranks)
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours form, ``size`` if there is none."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], self.size)

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Merge many pieces together, the leftmost lowest pair of each per step."""
        done: list[bytes] = [b""] * len(pieces)
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = np.full(len(ids), self.size, np.int64)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self._rank(ids[inner], ids[inner + 1])
        while len(ids):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(rank * len(ids) + np.arange(len(ids)), starts)
            open_ = lowest // len(ids) < self.size
            ends = np.r_[starts[1:], len(ids)]
            if not open_.all():
                flat, closed = ids.astype("<u4").tobytes(), starts[~open_]
                for piece, a, b in zip(owner[closed].tolist(), (4 * closed).tolist(), (4 * ends[~open_]).tolist()):
                    done[piece] = flat[a:b]
            at = lowest[open_] % len(ids)
            ids[at] = rank[at]
            keep = np.repeat(open_, ends - starts)
            keep[at + 1] = False
            moved = (np.cumsum(keep) - 1)[at]
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            for place in (moved - 1, moved):
                place = place[place >= 0]
                joined = place[(place + 1 < len(ids)) & (owner[np.minimum(place + 1, len(ids) - 1)] == owner[place])]
                rank[place] = self.size
                rank[joined] = self._rank(ids[joined], ids[joined + 1])
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge one long piece with a heap of its pairs."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = self._rank(ids[:-1], ids[1:])
        heap = [(r, i) for i, r in enumerate(ranks.tolist()) if r < self.size]
        heapq.heapify(heap)
        size, ids, ranks = len(ids), ids.tolist(), ranks.tolist() + [self.size]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        merged = dict(zip(self.pairs.tolist(), self.merged.tolist())) if len(heap) else {}
        while heap:
            rank, i = heapq.heappop(heap)
            if ranks[i] != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], ranks[gone] = rank, -1, self.size
            after[i] = after[gone]
            if after[i] < size:
                before[after[i]] = i
            for left in (before[i], i):
                if left < 0:
                    continue
                right = after[left]
                ranks[left] = merged.get(ids[left] * self.size + ids[right], self.size) if right < size else self.size
                if ranks[left] < self.size:
                    heapq.heappush(heap, (ranks[left], left))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of every piece. A piece that is a token stays whole."""
        if self.held > CACHED_BYTES:
            self.known.clear()
            self.held = 0
        new = [p for p in pieces if p not in self.known]
        whole = {p: self.ranks[p].to_bytes(4, "little") for p in new if p in self.ranks}
        parts = [p for p in new if p not in whole]
        short = [p for p in parts if len(p) <= LONG_PIECE]
        found = whole | dict(zip(short, self._merge_short(short))) | {p: self._merge_long(p) for p in parts if len(p) > LONG_PIECE}
        self.held += sum(len(p) + len(ids) + 150 for p, ids in found.items())
        self.known.update(found)
        return [self.known[p] for p in pieces]


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """A vocabulary with a base64 token and its rank on every line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=1)
def _merger(vocabulary: bytes) -> PairMerger:
    """One merger for all tasks of a Python worker, so that its pieces stay known."""
    return PairMerger(parse_ranks(vocabulary))


def _binary(parts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """An Arrow binary column from joined bytes and the end of every value."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(ends), [None, pa.py_buffer(np.r_[0, ends].astype(np.int64)), pa.py_buffer(np.ascontiguousarray(parts))]
    )


def encode_batch(texts: list[bytes], merger: PairMerger, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and byte offsets of all tokens of some UTF-8 texts, and each text's token count."""
    joined = b"".join(texts)
    points = np.frombuffer(joined.decode().encode("utf-32-le"), "<u4")
    width = np.int8(1) + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
    places = np.cumsum(width, dtype=np.int64) - width
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    starts = places[piece_starts(points, np.searchsorted(places, begins[sizes > 0]), classes)]
    pieces = _binary(np.frombuffer(joined, np.uint8), np.r_[starts[1:], len(joined)] if len(starts) else starts).dictionary_encode()
    encoded = merger.encode(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
    counts = np.array([len(e) // 4 for e in encoded], np.int64)
    kinds = pieces.indices.to_numpy()
    repeats = counts[kinds]
    ends = np.cumsum(repeats)
    every = np.frombuffer(b"".join(encoded), "<u4")
    ids = every[np.repeat((np.cumsum(counts) - counts)[kinds] - ends + repeats, repeats) + np.arange(ends[-1] if len(ends) else 0)]
    offsets = np.cumsum(merger.lengths[ids]) - merger.lengths[ids]
    tokens = np.searchsorted(offsets, begins + sizes) - np.searchsorted(offsets, begins)
    return ids, offsets - np.repeat(begins, tokens), tokens


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every whole text under a ranked byte-level vocabulary.

    Returns one row per input row: doc_id, ids, and offsets, the byte of the text at
    which each token starts; both are little-endian unsigned 32-bit integers. A null
    text counts as empty and has no tokens. Special tokens are ordinary text. The
    vocabulary is read on the driver and sent to the executors.
    """
    context = docs.sparkSession.sparkContext
    with open(ranks_path, "rb") as file:
        ranks = context.broadcast(file.read())
    classes = context.broadcast(code_point_classes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(ranks.value)
        for batch in batches:
            for part in bounded_slices(batch, "text", BATCH_TEXT):
                ids, offsets, tokens = encode_batch(utf8(part.column("text")), merger, classes.value)
                ends = 4 * np.cumsum(tokens)
                columns = [_binary(np.frombuffer(x.astype("<u4").tobytes(), np.uint8), ends).cast(pa.binary()) for x in (ids, offsets)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "ids", "offsets"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, offsets binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for.

    ``encoded`` has the columns of :func:`encode_documents` and may have others. Rows
    may hold any part of a document's tokens, as long as ids and offsets match.
    """
    with open(ranks_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(known: TokenBytes, ids: bytes | None, offsets: bytes | None) -> bytes:
        if not ids:
            return b""
        tokens, places = np.frombuffer(ids, "<u4"), np.frombuffer(offsets, "<u4").astype(np.int64)
        places = places - places[0]
        return known.decode(tokens, places, int(places[-1] + known.lengths[tokens[-1]]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = TokenBytes(parse_ranks(ranks.value))
        for batch in batches:
            for part in bounded_slices(batch, "ids", BATCH_TEXT):
                pairs = zip(part.column("ids").to_pylist(), part.column("offsets").to_pylist())
                decoded = pa.array([decode(known, *pair) for pair in pairs], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))
