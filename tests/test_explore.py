"""Feature screening, pairs and label audits on hand-made rows."""

import math

import numpy as np
import pytest

from zonecast.operators.explore import feature_label_pairs, screen_features, shared_information
from zonecast.plans import explore
from zonecast.schema import FEATURES, TRAINING_COLUMNS, TRAINING_SCHEMA

NAN = float("nan")


def test_pairs_keep_every_row_and_missing_values(spark):
    df = spark.createDataFrame([(1.0, None, 0.5), (NAN, 2.0, None)], "a double, b double, y double")
    found = sorted((r.feature, str(r.value), str(r.y)) for r in feature_label_pairs(df, ["a", "b"], "y").collect())
    assert found == [("a", "1.0", "0.5"), ("a", "nan", "None"), ("b", "2.0", "None"), ("b", "None", "0.5")]


def test_screening_by_hand(spark):
    """a rises with y, b falls, c is constant, d has no usable row; each skips its own gaps."""
    rows = [(1.0, 9.0, 5.0, None, 0.0), (2.0, 4.0, 5.0, NAN, 1.0), (3.0, 5.0, 5.0, None, 2.0), (NAN, None, 5.0, 1.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, y double")
    found = {r.feature: (r.n, r["corr"], r.weak, r["rank"]) for r in screen_features(df, ["a", "b", "c", "d"], "y").collect()}
    falls = -4 / math.sqrt(2 * 14)
    assert found == {"a": (3, pytest.approx(1.0), False, 1), "b": (3, pytest.approx(falls), False, 2), "c": (3, None, True, 3), "d": (0, None, True, 4)}


def test_missing_labels_before_and_after_cleaning(spark, tmp_path):
    def player(**values):
        row = {**dict.fromkeys(TRAINING_COLUMNS, 1.0), "Id": "p", "groupId": "g", "matchId": "m", "killPoints": "0", "matchType": "solo", **values}
        return tuple(row[c] for c in TRAINING_COLUMNS)

    rows = [player(), player(winPlacePerc=None), player(winPlacePerc=None, kills=None), player(walkDistance=NAN), player(rankPoints=None)]
    spark.createDataFrame(rows, TRAINING_SCHEMA).write.parquet(f"{tmp_path}/player_stats.parquet")
    assert {tuple(r) for r in explore.null_label_rows(spark, str(tmp_path)).collect()} == {("raw", 2, 5), ("modelling", 0, 2)}


def test_information_sees_what_correlation_misses(spark):
    rng = np.random.default_rng(6)
    x, noise = rng.uniform(-1, 1, 20_000), rng.normal(size=20_000)
    table = zip(x.tolist(), noise.tolist(), (x**2).tolist(), [3.0] * len(x))
    df = spark.createDataFrame(list(table), "bent double, noise double, y double, same double")
    linear = {r.feature: r["corr"] for r in screen_features(df, ["bent"], "y").collect()}
    found = {r.feature: r for r in shared_information(df, ["noise", "bent", "same"], "y").collect()}
    # Ten groups of x fall into pairs of the ten groups of y: each x group meets two of them.
    assert abs(linear["bent"]) < 0.05 and found["bent"].information == pytest.approx(math.log2(5), abs=0.15)
    assert found["noise"].information < 0.01 and found["same"].information == 0 and found["bent"]["rank"] == 1
    assert [tuple(r) for r in shared_information(df.limit(0), ["bent"], "y").collect()] == [("bent", 0, None, 1)]


def test_dependence_of_all_features(spark, small_dir):
    rows = explore.feature_dependence(spark, small_dir).collect()
    assert sorted(r.feature for r in rows) == sorted(FEATURES) and all(r.information >= 0 for r in rows)
    assert min(rows, key=lambda r: r["rank"]).feature in ("walkDistance", "killPlace")
