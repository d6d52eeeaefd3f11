"""Jobs that decide about features and models: ablation, context, and refits."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonecast.operators.models import without_feature
from zonecast.plans import ridge
from zonecast.plans.ridge import labelled_players
from zonecast.schema import FEATURES, LABEL


def test_gram_without_a_feature_equals_the_gram_of_the_rest():
    x = np.random.default_rng(5).normal(size=(40, 5))
    x[:, 0] = 1.0
    assert np.allclose(without_feature(x.T @ x, "b", ["a", "b", "c"]), x[:, [0, 1, 3, 4]].T @ x[:, [0, 1, 3, 4]])


def test_ablation_starts_from_the_full_model(spark, small_dir):
    rows = {r.removed: r for r in ridge.feature_ablation(spark, small_dir).collect()}
    full = ridge.ridge_cv_grid(spark, small_dir).where(F.col("regParam") == ridge.REG_PARAM).first()
    assert set(rows) == {"none", *FEATURES}
    assert rows["none"].fold_rmse == pytest.approx(full.fold_rmse, rel=1e-12)
    assert rows["none"].mean_rmse < rows["killPlace"].mean_rmse or rows["none"].mean_rmse < rows["walkDistance"].mean_rmse


def test_own_features_repeat_the_match_split_model(spark, small_dir):
    rows = {r.feature_set: r for r in ridge.team_context_model(spark, small_dir).collect()}
    match = ridge.match_split_holdout_metrics(spark, small_dir).where("split = 'match'").first()
    assert (rows["own"].features, rows["context"].features) == (16, 64)
    assert rows["own"].test_rows == rows["context"].test_rows == match.rows
    assert rows["own"].rmse == pytest.approx(match.rmse, rel=1e-9)


def test_new_players_need_features_and_a_result(spark):
    def player(i, team, value=1.0):
        return (i, team, "m", *[value] * len(FEATURES))

    players = spark.createDataFrame(
        [player("a", "g"), player("a", "g"), player("b", "g", None), player("c", "g", math.nan), player("d", "h"), player("e", "i")],
        "Id string, groupId string, matchId string, " + ", ".join(f"{c} double" for c in FEATURES),
    )
    results = spark.createDataFrame(
        [("g", "m", 0.5), ("g", "m", 0.5), ("h", "m", None), ("i", "other", 1.0)], f"groupId string, matchId string, {LABEL} double"
    )
    assert [(r.Id, r[LABEL]) for r in labelled_players(players, results).collect()] == [("a", 0.5)]


def test_refit_reports_both_models_and_chooses_one(spark, small_dir):
    rows = {r.model: r for r in ridge.refresh_with_results(spark, small_dir).collect()}
    assert rows["current"].training_rows == ridge.train_rows(spark, small_dir).count() < rows["refreshed"].training_rows
    assert rows["refreshed"].chosen == (rows["refreshed"].new_rmse < rows["current"].new_rmse) != rows["current"].chosen


def test_mode_models_equal_separate_fits(spark, small_dir):
    rows = {r["mode"]: r for r in ridge.mode_models(spark, small_dir).collect()}
    whole = ridge.ridge_holdout_metrics(spark, small_dir).first()
    assert rows["all"].test_rows == whole.rows and rows["all"].shared_rmse == pytest.approx(whole.rmse, rel=1e-9)
    assert {m: (r.test_rows, pytest.approx(r.shared_rmse, rel=1e-9)) for m, r in rows.items() if m != "all"} == {
        r["mode"]: (r.rows, r.rmse) for r in ridge.per_mode_holdout_metrics(spark, small_dir).collect()
    }
    mode = F.lower(F.trim("matchType")) == "squad-fpp"
    training, test = (side(spark, small_dir).where(mode).select(*FEATURES, LABEL) for side in (ridge.train_rows, ridge.test_rows))
    scored = ridge.M.ridge_pipeline(ridge.REG_PARAM).fit(training).transform(test)
    error = scored.agg(F.sqrt(F.avg((F.col(LABEL) - F.col("Prediction_WP")) ** 2))).first()[0]
    assert rows["squad-fpp"].own_rmse == pytest.approx(error, rel=1e-7) and rows["squad-fpp"].training_rows == training.count()
