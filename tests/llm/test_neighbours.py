"""Neighbours against brute force: exact with all buckets, recall with few."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonecast.llm.neighbours import PROBES, TABLES, bucket_blocks, key_axes, nearest_keys, nearest_neighbours, pseudo_rotation

SCHEMA = "vec_id long, embedding array<float>, rank int"


def brute_force(rows, asks, k):
    usable = {i: np.array(v, float) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 24}
    found = {}
    for q in filter(asks, usable):
        scores = [(-usable[q] @ v / np.sqrt((usable[q] @ usable[q]) * (v @ v)), i) for i, v in usable.items() if i != q]
        found[q] = [i for _, i in sorted((round(s, 9), i) for s, i in scores)[:k]]
    return found


def table(count):
    rng = np.random.default_rng(9)
    rows = [(i, v, 0) for i, v in enumerate(rng.normal(size=(count, 24)).astype(np.float32).tolist())]
    rows += [(count + i, rows[5][1], 0) for i in range(30)]
    rows += [(1_000, None, 0), (1_005, [0.0] * 24, 0), (1_010, [None] * 24, 0), (1_015, [float("nan")] * 24, 0), (1_020, [1.0, 2.0], 0), (1_025, [], 0)]
    return rows + [rows[10], (None, rows[3][1], 0)]


def searched(spark, rows, **options):
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, **options)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    result = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        result.setdefault(r.query_id, []).append(r.vec_id)
        assert len(result[r.query_id]) == r.rank
    return result


@pytest.mark.parametrize("block_rows", [20_000, 1])
def test_all_buckets_give_the_exact_result(spark, block_rows):
    rows = table(60)
    assert searched(spark, rows, tables=1, probes=64, block_rows=block_rows) == brute_force(rows, lambda i: i % 5 == 0, 5)


def test_recall_with_default_tables(spark):
    rows = table(800)
    found, exact = searched(spark, rows), brute_force(rows, lambda i: i % 5 == 0, 5)
    hits = sum(len(set(found.get(q, [])) & set(near)) for q, near in exact.items())
    assert hits >= 0.9 * sum(map(len, exact.values()))


def test_few_rows(spark):
    assert searched(spark, []) == {}
    assert searched(spark, [(0, [1.0, 0.0], 0), (1, [0.0, 1.0], 0)], probes=4) == {0: [1]}


@pytest.mark.parametrize("block_rows", [20_000, 2])
def test_small_tables_give_all_candidates(spark, block_rows):
    rows = table(6)[:6]
    assert searched(spark, rows, block_rows=block_rows) == brute_force(rows, lambda i: i % 5 == 0, 5)
    assert searched(spark, rows[:4], block_rows=block_rows) == brute_force(rows[:4], lambda i: i % 5 == 0, 5)


def test_outliers_find_neighbours_in_a_tight_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(size=(4, 24)), rng.normal(size=24) + rng.normal(scale=0.001, size=(60, 24))])
    rows = [(5 * i if i < 4 else 5 * i + 1, v.tolist(), 0) for i, v in enumerate(vectors)]
    assert {q: len(near) for q, near in searched(spark, rows).items()} == {0: 5, 5: 5, 10: 5, 15: 5}


def test_a_full_bucket_is_cut_by_its_own_count(spark):
    filed = spark.range(1_100).selectExpr("0 AS table_no", "IF(id < 1000, 3, id % 10 + 10) AS bucket")
    looked = spark.range(250).selectExpr("0 AS table_no", "IF(id < 210, 3, id % 20) AS bucket")
    found = {r.bucket: (r.filed_blocks, r.asked_blocks) for r in bucket_blocks(filed, looked, 100).collect()}
    assert found == {3: (11, 3), **{bucket: (1, 1) for bucket in range(10, 20)}}


def test_rotation_keeps_angles():
    vectors = np.random.default_rng(1).normal(size=(6, 10))
    turned = pseudo_rotation(vectors, 2)
    assert turned.shape == (6, 16) and np.allclose(turned @ turned.T, vectors @ vectors.T)


def test_the_share_of_compared_pairs_falls_as_tables_grow():
    """Unrelated vectors of 64 dimensions, the hardest case, with 300 queries."""
    vectors = np.random.default_rng(4).normal(size=(48_000, 64))
    vectors /= np.sqrt((vectors**2).sum(1))[:, None]
    shares = []
    for count in (2_000, 12_000, 48_000):
        rows, axes = vectors[:count], key_axes(count, 64)
        scores = rows[:300] @ rows.T
        np.fill_diagonal(scores, -2)
        met = np.zeros(scores.shape, bool)
        for table in range(TABLES):
            filed = nearest_keys(rows, table, axes, 1)[:, 0]
            looked = nearest_keys(rows[:300], table, axes, PROBES * (1 if len(axes) == 1 else 4))
            for query, keys in enumerate(looked):
                met[query] |= np.isin(filed, keys)
        assert np.take_along_axis(met, np.argpartition(-scores, 5, 1)[:, :5], 1).mean() >= 0.92
        shares.append(met.mean())
    assert shares[0] > 1.5 * shares[1] > 2 * shares[2]


def test_keys_tell_more_axes_apart_in_larger_tables():
    assert [key_axes(n, 64) for n in (0, 2_000, 12_000, 400_000, 10**9)] == [[64], [64], [64, 4], [64, 16], [64, 64, 16]]
