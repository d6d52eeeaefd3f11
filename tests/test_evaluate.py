"""Error bands, metrics and coverage on small hand-made tables."""

import math

from pyspark.sql import functions as F

from zonecast.operators import evaluate as ev


def test_band_edges_are_inclusive_and_null_nan_fall_in_band_3(spark):
    scaled = [0.0, 1.0, -1.0, 1.5, 2.0, -2.0, 2.5, None, float("nan")]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scaled)], "i int, s double")
    out = df.select("i", ev.error_band(F.col("s"), F.lit(0.5)).alias("band")).orderBy("i").collect()
    assert [r["band"] for r in out] == [1, 1, 1, 2, 2, 2, 3, 3, 3]


def test_rmse_and_r2_use_the_mean_of_the_evaluated_rows(spark):
    df = spark.createDataFrame([(0.0, 0.25), (0.5, 0.5), (1.0, 0.75)], "winPlacePerc double, Prediction_WP double")
    row = ev.regression_metrics(df).first()
    assert row["rows"] == 3
    assert math.isclose(row["rmse"], 0.204124145, rel_tol=1e-8)
    assert math.isclose(row["r2"], 0.75, rel_tol=1e-12)


def test_r2_is_null_for_constant_labels(spark):
    df = spark.createDataFrame([(0.5, 0.4), (0.5, 0.6)], "winPlacePerc double, Prediction_WP double")
    assert ev.regression_metrics(df).first()["r2"] is None


def test_perfect_fit_puts_every_row_in_band_1_without_division_error(spark):
    df = spark.createDataFrame([(0.1, 0.1), (0.9, 0.9)], "winPlacePerc double, Prediction_WP double")
    banded = ev.residuals(df, ev.regression_metrics(df).select("rmse"))
    rows = banded.collect()
    assert all(r["band"] == 1 and r["scaled_residual"] is None for r in rows)
    coverage = ev.band_coverage(ev.band_counts(banded)).collect()
    assert [(r["band"], r["count"], r["cumulative_share"]) for r in coverage] == [(1, 2, 1.0)]


def test_coverage_is_cumulative_over_non_empty_bands(spark):
    counts = spark.createDataFrame([(1, 6), (3, 2)], "band int, count bigint")
    rows = ev.band_coverage(counts).orderBy("band").collect()
    assert [(r["band"], r["share"], r["cumulative_share"]) for r in rows] == [(1, 0.75, 0.75), (3, 0.25, 1.0)]


def test_compare_predictions_ranks_by_rmse(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.5), (1.0, 0.9, 0.5)], "winPlacePerc double, a double, b double")
    rows = ev.compare_predictions(df, {"a": "a", "b": "b"}).orderBy("rank").collect()
    assert [r["model"] for r in rows] == ["a", "b"]
