"""Source budgets against repeated resharing, and takings near the targets."""

import random
from collections import defaultdict

import pytest

from tests.llm.tables import documents
from zonecast.llm.mixing import mix_sources, mixed_documents, source_targets


def reshared(sizes, weights, most):
    """Share by weight; what is above the cap goes to the others until none is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped = set()
    while True:
        free = [s for s in names if s not in capped]
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s]}
        if not above:
            return {s: share.get(s, most * sizes[s]) for s in names}
        capped |= above


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, "é": 30, "Z": 1000, None: 7, "z": 0}, {"a": 5}, {"a": 0, "b": 0}])
def test_targets_match_resharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table, (5.0, 2.0, 1.0), 3).collect()}
    assert got == pytest.approx(reshared(sizes, (5, 2, 1), 3))


def test_takings_come_near_targets_and_documents_follow(spark):
    random.seed(4)
    texts = ["word " * random.randrange(1, 60) for _ in range(600)] + [None, "", "long " * 3_000]
    sources = [random.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    docs = documents(spark, texts, sources=sources)
    rows = mix_sources(docs).collect()
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        source = sources[r.doc_id]
        assert r.size == len((texts[r.doc_id] or "").split()) and 0 <= r.copies <= 3
        taken[source, r.target] += r.size * r.copies
        largest[source] = max(largest[source], r.size)
    assert len(taken) == 4
    assert all(abs(words - target) <= largest[source] / 2 + 1e-6 for (source, target), words in taken.items())
    assert sorted((r.doc_id, r.copies) for r in rows) == sorted((r.doc_id, r.copies) for r in mix_sources(docs.repartition(7)).collect())
    mixed = mixed_documents(docs.selectExpr("*", "1 AS copies", "2 AS number"))
    assert mixed.columns == [*docs.columns, "copies", "number"]
    counted = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counted == {r.doc_id: r.copies for r in rows if r.copies}


def test_empty_table(spark):
    assert mix_sources(documents(spark, [])).count() == 0
