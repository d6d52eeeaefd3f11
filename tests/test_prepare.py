"""Cleaning, splitting and fold assignment."""

from pyspark.sql import functions as F

from zonecast.functions.columns import hash_bucket
from zonecast.operators.prepare import fold_of, modelling_view, random_side, split_side
from zonecast.schema import MODELLING_COLUMNS, TRAINING_COLUMNS, TRAINING_SCHEMA


def _player(**values):
    row = {c: (None if c in ("Id", "groupId", "matchId", "killPoints", "matchType") else 1.0) for c in TRAINING_COLUMNS}
    row.update(Id="p", groupId="g", matchId="m", killPoints="0", matchType="solo", winPlacePerc=0.5)
    row.update(values)
    return tuple(row[c] for c in TRAINING_COLUMNS)


def test_hash_matches_known_values(spark):
    df = spark.createDataFrame([("p0",), ("p1",)], "Id string")
    out = df.select(hash_bucket("20583761:", "Id").alias("h")).collect()
    assert [r["h"] for r in out] == [818781230, 4252636980]


def test_modelling_view_drops_null_and_nan_only_in_kept_columns(spark):
    rows = [
        _player(Id="a", winPlacePerc=None),
        _player(Id="b", walkDistance=float("nan")),
        _player(Id="c", rankPoints=None),
        _player(Id="d"),
    ]
    df = spark.createDataFrame(rows, TRAINING_SCHEMA)
    view = modelling_view(df)
    assert view.columns == MODELLING_COLUMNS
    assert view.count() == 2


def test_split_and_folds_keep_copies_together(spark):
    df = spark.range(2000).select(F.concat(F.lit("id"), (F.col("id") % 500).cast("string")).alias("Id"))
    out = df.select("Id", split_side("Id").alias("side"), fold_of("Id").alias("fold"))
    per_id = out.groupBy("Id").agg(F.countDistinct("side").alias("s"), F.countDistinct("fold").alias("f"))
    assert per_id.where("s > 1 OR f > 1").count() == 0
    assert {r["fold"] for r in out.select("fold").distinct().collect()} == {0, 1, 2}
    share = out.where("side = 'test'").count() / 2000
    assert 0.08 < share < 0.22


def test_random_side_is_disjoint_exhaustive_and_repeatable(spark):
    df = spark.range(20000).repartition(4)
    a = random_side(df).groupBy("side").count().collect()
    b = random_side(df).groupBy("side").count().collect()
    counts = {r["side"]: r["count"] for r in a}
    assert sum(counts.values()) == 20000
    assert abs(counts["test"] / 20000 - 0.15) < 0.02
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
