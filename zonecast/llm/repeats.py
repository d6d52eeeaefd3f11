"""Removal of passages that repeat across documents, by suffix sorting.

A byte goes if a string of ``length`` bytes that covers it also starts in a
document with a smaller id. All texts would make a suffix array many times the
size of the corpus, so the work is dealt out by content first:

1. Every string of ``length`` bytes has an anchor, the smallest hash of the
   grams in it. Equal strings have equal anchors, so a string whose anchor occurs in
   one document only cannot repeat and is left out.
2. The remaining stretches of text go to the partition of their anchor, where all
   equal strings meet. A stretch that an earlier document of the same group has
   in full is settled before and stays behind, so the inside of a passage that very
   many documents share arrives once per group. There the suffixes are sorted with a difference cover
   (triples, recursion on names, merge), and neighbours in that order with equal
   prefixes form the classes of equal strings.
3. Each document gets back the stretches that an earlier document has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.suffixes import same_prefixes, suffix_order

LENGTH = 50
PART_BYTES = 2 << 20
PARTS_PER_LIST = 8
SORTED_BYTES = 1 << 20
COMPARED_STRINGS = 1 << 20
_LAST_ID = np.iinfo(np.int64).max
_STRETCHES = "bucket long, part long, content binary, sizes binary, slots binary, ids binary, docs binary, starts binary"


def _ordered(part: pa.Table) -> tuple[list[int | None], list[bytes]]:
    """The part's documents in an order that only their content decides."""
    texts = [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]
    rows = sorted(zip(part.column("doc_id").to_pylist(), texts), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    return [r[0] for r in rows], [r[1] for r in rows]


def _anchored(texts: list[bytes], length: int):
    """Runs of strings with one anchor: anchor, document, first and last start."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    data = b"".join(texts)
    gram = max(1, min(18, length // 2))
    count, window = len(data) - gram + 1, length - gram + 1
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return data, begins, none.astype(np.uint64), none, none, none
    padded = np.frombuffer(data + bytes(8), np.uint8)
    words = np.ndarray((len(data) + 1,), np.uint64, padded.data, 0, (1,))
    hashes = np.full(count, gram, np.uint64)
    for offset in [*range(0, gram - 8, 8), max(0, gram - 8)]:
        part = words[offset : offset + count]
        hashes ^= part if gram >= 8 else part & np.uint64((1 << 8 * gram) - 1)
        hashes *= np.uint64(0x9E3779B185EBCA87)
        hashes ^= hashes >> np.uint64(32)
    step = 1
    while 2 * step <= window:
        hashes = np.minimum(hashes[:-step], hashes[step:])
        step *= 2
    if step < window:
        hashes = np.minimum(hashes[: step - window], hashes[window - step :])
    docs = np.repeat(np.arange(len(texts)), np.maximum(sizes - length + 1, 0))
    within = np.arange(len(docs)) - np.repeat(np.cumsum(np.maximum(sizes - length + 1, 0)) - np.maximum(sizes - length + 1, 0), np.maximum(sizes - length + 1, 0))
    anchors = hashes[begins[docs] + within]
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (docs[1:] != docs[:-1])])) if len(docs) else np.zeros(0, np.int64)
    last = np.append(new[1:], len(docs)) - 1 if len(new) else new
    # The smallest of many hashes is itself small; this spreads the anchors evenly over the buckets again.
    return data, begins, anchors[new] * np.uint64(0x9E3779B97F4A7C15), docs[new], within[new], within[last]


def _bucket(anchors: np.ndarray, buckets: int) -> np.ndarray:
    return ((anchors >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _list_anchors(part: pa.Table, length: int, buckets: int) -> pa.Table:
    """The part's anchors per bucket, those of several documents apart."""
    ids, texts = _ordered(part)
    _, _, anchors, docs, _, _ = _anchored(texts, length)
    owners = np.array([_LAST_ID if i is None else i for i in ids], np.int64)[docs]
    order = np.lexsort((owners, anchors))
    anchors, owners = anchors[order], owners[order]
    new = np.concatenate([[True], anchors[1:] != anchors[:-1]]) if len(anchors) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchors)) - 1 if len(first) else first
    several, anchors = owners[first] != owners[last], anchors[first]
    ends = np.searchsorted(_bucket(anchors, buckets), np.arange(buckets + 1))
    number, rows = part.column("part")[0].as_py(), []
    for bucket in np.flatnonzero(np.diff(ends)):
        own = slice(ends[bucket], ends[bucket + 1])
        rows.append((int(bucket), number, anchors[own][~several[own]].tobytes(), anchors[own][several[own]].tobytes()))
    return _table(rows, ["bucket", "part", "single", "several"], 2)


def _table(rows: list[tuple], names: list[str], longs: int) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table({n: pa.array(c, pa.int64() if i < longs else pa.binary()) for i, (n, c) in enumerate(zip(names, columns))})


def _numbers(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    return [np.frombuffer(v, kind) for v in column.to_pylist()]


def _among(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted ``found``."""
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values


def _repeated_anchors(lists: pa.Table) -> pa.Table:
    """Tell each part which of its anchors other documents have as well."""
    single, several = _numbers(lists.column("single"), np.uint64), _numbers(lists.column("several"), np.uint64)
    values, parts = np.unique(np.concatenate([*single, *several]), return_counts=True)
    repeated = np.union1d(values[parts > 1], np.concatenate(several))
    rows = []
    for part, a, b in zip(lists.column("part").to_pylist(), single, several):
        own = np.concatenate([a[_among(a, repeated)], b])
        if len(own):
            rows.append((part, own.tobytes()))
    return _table(rows, ["part", "anchors"], 1)


def _stretches(part: pa.Table, repeated: pa.Table, length: int, buckets: int) -> pa.Table:
    """Text around the repeated anchors, dealt to the anchors' buckets.

    Of equal stretches only the earliest document's goes there. The others are gone
    for certain; their places go to a bucket of the part's own, numbered below zero.
    """
    names = [c.split()[0] for c in _STRETCHES.split(", ")]
    if not part.num_rows or not repeated.num_rows:
        return _table([], names, 2)
    ids, texts = _ordered(part)
    data, begins, anchors, docs, first, last = _anchored(texts, length)
    chosen = np.flatnonzero(np.isin(anchors, np.concatenate(_numbers(repeated.column("anchors"), np.uint64))))
    chosen = chosen[np.argsort(anchors[chosen], kind="stable")]
    anchors, docs, first, last = anchors[chosen], docs[chosen], first[chosen], last[chosen]
    owners = np.array([_LAST_ID if i is None else i for i in ids], np.int64)[docs]
    starts, sizes = begins[docs] + first, last - first + length
    pieces = [data[s : s + n] for s, n in zip(starts.tolist(), sizes.tolist())]
    numbers: dict[bytes, int] = {}
    text_of = np.fromiter((numbers.setdefault(piece, len(numbers)) for piece in pieces), np.int64, len(pieces))
    least = np.full(len(numbers), _LAST_ID)
    np.minimum.at(least, text_of, owners)
    settled = owners > least[text_of]
    number, rows = part.column("part")[0].as_py(), []
    if settled.any():
        places = [n[settled].astype(np.int32).tobytes() for n in (sizes, docs, first)]
        rows.append((-1 - number, number, b"", places[0], b"", b"", *places[1:]))
    left = np.flatnonzero(~settled)
    anchors, sizes, owners, docs, first = (n[left] for n in (anchors, sizes, owners, docs, first))
    slots = (anchors >> np.uint64(16)).astype(np.uint8)
    ends = np.searchsorted(_bucket(anchors, buckets), np.arange(buckets + 1))
    for bucket in np.flatnonzero(np.diff(ends)):
        own = slice(ends[bucket], ends[bucket + 1])
        content = b"".join([pieces[i] for i in left[own].tolist()])
        arrays = (sizes[own].astype(np.int32), slots[own], owners[own], docs[own].astype(np.int32), first[own].astype(np.int32))
        rows.append((int(bucket), number, content, *[n.tobytes() for n in arrays]))
    return _table(rows, names, 2)


def _earliest(stretches: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest owner of each string of ``length`` bytes in the stretches, and
    where the strings of each stretch start in that list."""
    text = np.frombuffer(b"".join(stretches), np.uint8)
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
    strings = sizes - length + 1
    whole = np.ones(len(text), bool)
    ends = np.cumsum(sizes)
    for back in range(1, length):
        whole[ends - back] = False
    order = suffix_order(text.astype(np.int64) + 1, length)
    order = order[whole[order]]
    classes = same_prefixes(text, order, length)
    number = np.cumsum(whole) - 1
    owner = np.repeat(owners, strings)[number[order]]
    least = np.minimum.reduceat(owner, np.flatnonzero(np.diff(classes, prepend=-1)))
    found = np.empty(len(order), np.int64)
    found[number[order]] = least[classes]
    return found, np.cumsum(strings) - strings


def _bounded(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Ranges of neighbours whose sizes sum to little more than ``most``."""
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // most)) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]))


def _earlier_copies(lists: pa.Table, length: int) -> pa.Table:
    """Byte ranges of each document that an earlier document has as well."""
    if lists.column("bucket")[0].as_py() < 0:
        ends = [(a + n).tobytes() for a, n in zip(_numbers(lists.column("starts"), np.int32), _numbers(lists.column("sizes"), np.int32))]
        return pa.table({"part": lists.column("part"), "docs": lists.column("docs"), "starts": lists.column("starts"), "ends": pa.array(ends, pa.binary())})
    kinds = {"sizes": np.int32, "slots": np.uint8, "ids": np.int64, "docs": np.int32, "starts": np.int32}
    columns = {name: _numbers(lists.column(name), kind) for name, kind in kinds.items()}
    sizes, slots, ids, docs, starts = (np.concatenate(columns[name]) for name in kinds)
    parts = np.repeat(lists.column("part").to_numpy(), [len(c) for c in columns["sizes"]])
    numbers: dict[bytes, int] = {}
    text_of = np.empty(len(sizes), np.int64)
    at = 0
    for content, own in zip(lists.column("content").to_pylist(), columns["sizes"]):
        place = 0
        for size in own.tolist():
            text_of[at] = numbers.setdefault(content[place : place + size], len(numbers))
            place, at = place + size, at + 1
    texts = list(numbers)
    del numbers
    owner, slot = np.full(len(texts), _LAST_ID), np.zeros(len(texts), np.uint8)
    np.minimum.at(owner, text_of, ids)
    slot[text_of] = slots
    order = np.argsort(slot, kind="stable")
    weight = np.cumsum(np.fromiter((len(texts[i]) for i in order), np.int64, len(order)))
    cut = np.flatnonzero(np.diff(slot[order], prepend=-1))  # equal strings are in one slot
    groups, done = [], 0
    for start, end in zip(cut, [*cut[1:], len(order)]):
        if not groups or weight[end - 1] - done > SORTED_BYTES:
            groups.append([start, end])
            done = weight[start - 1] if start else 0
        groups[-1][1] = end
    by_text = np.argsort(text_of, kind="stable")
    bounds = np.searchsorted(text_of[by_text], np.arange(len(texts) + 1))
    found_rows, found_from, found_to = [], [], []
    for start, end in groups:
        chosen = order[start:end]
        least, offsets = _earliest([texts[i] for i in chosen], owner[chosen], length)
        counts = np.diff(np.append(offsets, len(least)))
        uses = bounds[chosen + 1] - bounds[chosen]
        rows = np.concatenate([by_text[bounds[i] : bounds[i + 1]] for i in chosen])
        each, base = np.repeat(counts, uses), np.repeat(offsets, uses)
        for a, b in _bounded(each, COMPARED_STRINGS):
            row = np.repeat(np.arange(a, b), each[a:b])
            place = np.arange(len(row)) - np.repeat(np.cumsum(each[a:b]) - each[a:b], each[a:b])
            gone = least[base[row] + place] < ids[rows[row]]
            row, place = row[gone], place[gone]
            if len(row):
                new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 1))
                last = np.append(new[1:], len(row)) - 1
                found_rows.append(rows[row[new]])
                found_from.append(place[new])
                found_to.append(place[last] + length)
    if not found_rows:
        return _table([], ["part", "docs", "starts", "ends"], 1)
    rows = np.concatenate(found_rows)
    begins, ends = starts[rows] + np.concatenate(found_from), starts[rows] + np.concatenate(found_to)
    rows_of = np.argsort(parts[rows], kind="stable")
    rows, begins, ends = rows[rows_of], begins[rows_of].astype(np.int32), ends[rows_of].astype(np.int32)
    cuts = np.flatnonzero(np.diff(parts[rows], prepend=-1))
    out = [
        (int(parts[rows[a]]), docs[rows[a:b]].tobytes(), begins[a:b].tobytes(), ends[a:b].tobytes())
        for a, b in zip(cuts, [*cuts[1:], len(rows)])
    ]
    return _table(out, ["part", "docs", "starts", "ends"], 1)


def _without_copies(part: pa.Table, ranges: pa.Table) -> pa.Table:
    """Cut the ranges out of the documents; overlapping and touching ones join."""
    ids, texts = _ordered(part)
    spans: list[list[dict]] = [[] for _ in texts]
    if ranges.num_rows:
        docs = np.concatenate(_numbers(ranges.column("docs"), np.int32))
        starts, ends = (np.concatenate(_numbers(ranges.column(c), np.int32)) for c in ("starts", "ends"))
        order = np.lexsort((starts, docs))
        for doc, start, end in zip(docs[order].tolist(), starts[order].tolist(), ends[order].tolist()):
            own = spans[doc]
            if own and start <= own[-1]["end"]:
                own[-1]["end"] = max(end, own[-1]["end"])
            else:
                own.append({"start": start, "end": end})
    kept = []
    for text, own in zip(texts, spans):
        edges = [0, *[e for s in own for e in (s["start"], s["end"])], len(text)]
        kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])]) if own else text)
    kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    return pa.table({
        "doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(map(len, texts), pa.int64()),
        "spans": pa.array(spans, kind), "kept": pa.array(kept, pa.binary()),
    })


def remove_repeats(docs: DataFrame, length: int = LENGTH, part_bytes: int = PART_BYTES) -> DataFrame:
    """Cut out all text that an earlier document (smaller doc_id) has as well.

    A byte is removed if it lies in a string of ``length`` bytes that also starts in
    an earlier document; texts are compared as they came in. Returns one row per
    input row: doc_id, n_bytes, spans (the maximal removed byte ranges, end
    exclusive) and kept (the remaining bytes). A null text is empty, texts shorter
    than ``length`` stay whole, rows with one doc_id never remove each other's text,
    and a null doc_id counts as the last. ``part_bytes`` is the text that one
    group of documents holds in memory.
    """
    if length < 8:
        raise ValueError("length must be 8 bytes or more")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // part_bytes
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", part)
    by_part = texts.groupBy("part")
    lists = by_part.applyInArrow(lambda t: _list_anchors(t, length, 1 + parts // PARTS_PER_LIST), "bucket long, part long, single binary, several binary")
    repeated = lists.groupBy("bucket").applyInArrow(_repeated_anchors, "part long, anchors binary")
    stretches = by_part.cogroup(repeated.groupBy("part")).applyInArrow(lambda t, r: _stretches(t, r, length, parts), _STRETCHES)
    ranges = stretches.groupBy("bucket").applyInArrow(lambda t: _earlier_copies(t, length), "part long, docs binary, starts binary, ends binary")
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return by_part.cogroup(ranges.groupBy("part")).applyInArrow(_without_copies, schema)
