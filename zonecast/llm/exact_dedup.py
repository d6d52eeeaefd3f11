"""Exact de-duplication of texts with compressed radix (Patricia) tries.

Texts are dealt to partitions by length and content hash. Each partition
inserts the full byte strings into a trie whose terminal nodes keep the owner
of the text and its number of copies. Copies are combined before the shuffle,
so a text that a third of the rows share arrives as a few rows.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.texts import map_texts, utf8

TRIE_BYTES = 64 << 20
NODE_BYTES = 400


class _Node:
    __slots__ = ("label", "children", "value", "spill")

    def __init__(self, label: bytes, value=None):
        self.label, self.value, self.children, self.spill = label, value, {}, None


def _shared(label: bytes, text: bytes, at: int) -> int:
    """Length of the common prefix of ``label`` and ``text[at:]``."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class OwnerTrie:
    """A radix trie from byte strings to (owner, copies, digest).

    When the labels held exceed ``memory`` bytes, the heaviest subtree moves to
    a temporary file, and later strings below it are appended there. ``items``
    replays each file into a trie of its own, so memory stays bounded however
    many strings a partition has.
    """

    def __init__(self, better=min, memory: int = TRIE_BYTES):
        self.root, self.better, self.memory, self.held = _Node(b""), better, memory, 0
        self.spilled: list[_Node] = []

    def insert(self, text: bytes, owner: int | None, copies: int, digest) -> None:
        node, at = self.root, 0
        while True:
            if node.spill is not None:
                pickle.dump((text[at:], owner, copies, digest), node.spill)
                return
            if at == len(text):
                node.value = self._merged(node.value, owner, copies, digest)
                return
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = _Node(text[at:], (owner, copies, digest))
                self.held += len(text) - at + NODE_BYTES
                if self.held > self.memory:
                    self._spill()
                return
            if not text.startswith(child.label, at):
                length = _shared(child.label, text, at)
                fork = _Node(child.label[:length])
                child.label = child.label[length:]
                fork.children[child.label[0]] = child
                node.children[text[at]] = child = fork
                self.held += NODE_BYTES
            node, at = child, at + len(child.label)

    def _merged(self, value, owner, copies, digest):
        if value is None:
            return owner, copies, digest
        owners = [o for o in (value[0], owner) if o is not None]
        return (self.better(owners) if owners else None), value[1] + copies, digest

    @staticmethod
    def _terminals(top: _Node) -> Iterator[tuple[bytes, tuple]]:
        """Strings below ``top``, without its own label, and their values."""
        todo = [(b"", top)]
        while todo:
            path, node = todo.pop()
            if node.value is not None:
                yield path, node.value
            todo += [(path + child.label, child) for child in node.children.values()]

    @staticmethod
    def _weight(top: _Node) -> tuple[int, bool]:
        """Bytes held below ``top``, and whether a part of it was spilled before."""
        total, spilled, todo = 0, False, [top]
        while todo:
            node = todo.pop()
            total += len(node.label) + NODE_BYTES
            spilled |= node.spill is not None
            todo += node.children.values()
        return total, spilled

    def _spill(self) -> None:
        """Move the heaviest subtree that has nothing spilled yet to a file."""
        node = self.root
        while True:
            choices = [(*self._weight(c), c) for c in node.children.values() if c.spill is None]
            if not choices:
                return
            weight, partly, top = max(choices, key=lambda x: x[0])
            if not partly and (len(node.children) > 1 or not top.children):
                break
            node = top
        top.spill = tempfile.TemporaryFile()
        for rest, value in self._terminals(top):
            pickle.dump((rest, *value), top.spill)
        top.children, top.value = {}, None
        self.spilled.append(top)
        self.held -= weight - len(top.label) - NODE_BYTES

    def items(self) -> Iterator[tuple]:
        """(owner, copies, digest) of every distinct string."""
        for _, value in self._terminals(self.root):
            yield value
        self.root = _Node(b"")
        for node in self.spilled:
            part = OwnerTrie(self.better, self.memory)
            with node.spill as file:
                file.seek(0)
                while True:
                    try:
                        part.insert(*pickle.load(file))
                    except EOFError:
                        break
            yield from part.items()


def exact_groups(docs: DataFrame, keep: str = "first", memory: int = TRIE_BYTES) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns one row per input row: doc_id, keep_id (the smallest doc_id of the
    group, or the largest with ``keep="last"``), group_size, kept, n_bytes and
    text_sha256 of the normalised text. A null text equals an empty one. A null
    doc_id never owns a group that has other ids. Rows that repeat the kept
    doc_id are all marked as kept. Other columns of ``docs`` are ignored.
    """
    better = {"first": min, "last": max}[keep]
    rows = docs.select("doc_id", "text")

    def keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t.lower() for t in utf8(batch.column("text"))]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())],
            ["doc_id", "n_bytes", "digest"],
        )

    def combine(batch: pa.RecordBatch) -> pa.RecordBatch:
        """One row per distinct text of the batch."""
        found: dict[bytes, tuple[int | None, int]] = {}
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
            owner, copies = found.get(text := text.lower(), (None, 0))
            ids = [i for i in (owner, doc_id) if i is not None]
            found[text] = (better(ids) if ids else None), copies + 1
        return pa.RecordBatch.from_arrays(
            [
                pa.array(map(len, found), pa.int64()),
                pa.array([hashlib.sha256(t).digest() for t in found], pa.binary()),
                pa.array(found, pa.binary()),
                pa.array([v[0] for v in found.values()], pa.int64()),
                pa.array([v[1] for v in found.values()], pa.int64()),
            ],
            ["n_bytes", "digest", "content", "owner", "copies"],
        )

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = OwnerTrie(better, memory)
        for batch in batches:
            columns = [batch.column(c) for c in ("content", "owner", "copies", "digest")]
            for row in range(batch.num_rows):
                trie.insert(*(c[row].as_py() for c in columns))
        found: list[tuple] = []
        for value in trie.items():
            found.append(value)
            if len(found) == 50_000:
                yield _owner_batch(found)
                found = []
        yield _owner_batch(found)

    groups = (
        map_texts(rows, combine, "n_bytes long, digest binary, content binary, owner long, copies long")
        .repartition("n_bytes", "digest")
        .mapInArrow(owners, "keep_id long, group_size long, digest binary")
    )
    return (
        map_texts(rows, keys, "doc_id long, n_bytes long, digest binary")
        .join(groups, "digest")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "n_bytes",
        )
    )


def _owner_batch(found: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.binary())
    arrays = [pa.array([value[i] for value in found], kind) for i, kind in enumerate(types)]
    return pa.RecordBatch.from_arrays(arrays, ["keep_id", "group_size", "digest"])
