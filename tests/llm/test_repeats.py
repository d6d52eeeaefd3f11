"""Removed bytes against a direct search, and suffix order against sorting."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.tables import documents
from zonecast.llm.repeats import _anchored, _bucket, _stretches, remove_repeats
from zonecast.llm.suffixes import same_prefixes, suffix_order


def plain_removal(rows, length):
    """Bytes that stay and the number of removed runs, by comparing every string."""
    first = {}
    key = lambda i: float("inf") if i is None else i
    for i, text in rows:
        for at in range(len(text) - length + 1):
            piece = text[at : at + length]
            first[piece] = min(first.get(piece, float("inf")), key(i))
    result = []
    for i, text in rows:
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < key(i):
                gone[at : at + length] = True
        runs = int((np.diff(gone[:-1].astype(int), prepend=0) == 1).sum())
        result.append((i, bytes(b for b, g in zip(text, gone) if not g), runs))
    return result


@pytest.mark.parametrize(("length", "part_bytes"), [(50, 4 << 20), (50, 3_000), (9, 2_000), (20, 500)])
def test_matches_direct_search(spark, length, part_bytes):
    random.seed(length + part_bytes)
    passages = ["".join(random.choices("abcdé ", k=random.randrange(20, 160))) for _ in range(12)]
    texts = ["".join(random.choices([*passages, "x", "yz"], k=random.randrange(9))) for _ in range(60)]
    texts += [None, "", "a" * 400, "a" * 60, texts[3], texts[3], passages[0] * 20]
    ids = random.sample(range(1_000), len(texts) - 3) + [None, 5_000, 5_000]
    rows = remove_repeats(documents(spark, texts, ids), length, part_bytes).collect()
    want = plain_removal([(i, (t or "").encode()) for i, t in zip(ids, texts)], length)
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, bytes(r.kept), len(r.spans)) for r in rows), key=order) == sorted(want, key=order)
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.spans) for r in rows)


def test_shared_text_goes_once_from_every_group():
    """One passage in all documents of a group, the earliest document last."""
    random.seed(2)
    passage = "".join(random.choices("abcdefgh ", k=400))
    part = pa.table({"doc_id": [*range(50, 0, -1), None], "text": [f"{i:>60}{passage}" for i in range(51)], "part": [3] * 51})
    _, _, anchors, _, _, _ = _anchored([t.encode() for t in part.column("text").to_pylist()], 50)
    rows = _stretches(part, pa.table({"part": [3], "anchors": [np.unique(anchors).tobytes()]}), 50, 4).to_pylist()
    assert [r["bucket"] for r in rows if not r["content"]] == [-4]
    assert sum(r["content"].count(passage[200:230].encode()) for r in rows) <= 4


def test_anchors_spread_over_all_buckets():
    random.seed(3)
    _, _, anchors, _, _, _ = _anchored(["".join(random.choices("abcdefgh ", k=100_000)).encode()], 50)
    held = np.bincount(_bucket(anchors, 40), minlength=40)
    assert held.max() < 1.5 * held.mean() and held.min() > 0.5 * held.mean()


def test_suffix_order_matches_sorting():
    rng = np.random.default_rng(4)
    for _ in range(500):
        symbols = rng.integers(1, 2 + rng.integers(1, 4), rng.integers(0, 60))
        whole = suffix_order(symbols, 10**9).tolist()
        assert whole == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())
        reach = int(rng.integers(1, 12))
        prefixes = [symbols[i : i + reach].tolist() for i in suffix_order(symbols, reach)]
        assert prefixes == sorted(prefixes)


def test_equal_prefixes_share_a_class():
    text = np.frombuffer(b"banana banana", np.uint8)
    order = suffix_order(text.astype(np.int64) + 1, 5)
    order = order[order <= len(text) - 5]
    classes = dict(zip(order.tolist(), same_prefixes(text, order, 5).tolist()))
    assert classes[0] == classes[7] and classes[1] == classes[8] and len(set(classes.values())) == len(classes) - 2


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
