"""Jobs whose values are not fixed, checked against exact computations and
laws on the smallest tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from zonecast.plans import profile, ridge, scoring, statement_sql, trees
from zonecast.plans.common import players, split_rows
from zonecast.schema import FEATURES, LABEL, MODELLING_COLUMNS


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def _modelling_count(con):
    return con.execute(f"SELECT count(*) FROM ({statement_sql('prepare_modelling_view')})").fetchone()[0]


def test_stratified_sample_keeps_about_one_percent_of_each_mode(spark, small_dir):
    sample = profile.stratified_sample_by_mode(spark, small_dir)
    kept = {r["mode"]: r["count"] for r in sample.groupBy("mode").count().collect()}
    totals = {r["mode"]: r["count"] for r in profile.match_type_mix(spark, small_dir).select("mode", F.col("players").alias("count")).collect()}
    for mode, n in totals.items():
        assert abs(kept.get(mode, 0) - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1
    assert sample.join(players(spark, small_dir).select("Id").distinct(), "Id", "left_anti").count() == 0


def test_approximate_distinct_counts_are_close(spark, small_dir, con):
    est = {r["mode"]: (r["players_est"], r["matches_est"]) for r in profile.distinct_players_per_mode_approx(spark, small_dir).collect()}
    exact_sql = """
      SELECT coalesce(m.matchType, 'unknown') AS mode, count(DISTINCT s.Id), count(DISTINCT s.matchId)
      FROM player_stats s LEFT JOIN match_modes m ON lower(regexp_replace(s.matchType, '^\\s+|\\s+$', '', 'g')) = m.matchType
      GROUP BY 1"""
    for mode, players_n, matches_n in con.execute(exact_sql).fetchall():
        for got, want in zip(est[mode], (players_n, matches_n)):
            assert abs(got - want) <= (5 if want < 100 else 0.05 * want)


def _rank_ok(values, v, p):
    values = np.sort(np.asarray(values))
    n = len(values)
    lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
    return lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_quantiles_have_small_rank_error(spark, small_dir, con):
    rows = profile.feature_quantiles_approx(spark, small_dir).collect()
    assert len(rows) == len(MODELLING_COLUMNS) * 5
    for r in rows:
        values = [x for (x,) in con.execute(f'SELECT "{r["column"]}" FROM player_stats WHERE "{r["column"]}" IS NOT NULL AND NOT isnan("{r["column"]}")').fetchall()]
        assert _rank_ok(values, r["value"], r["p"])


def test_label_quartiles_per_family_have_small_rank_error(spark, small_dir):
    labelled = profile.label_median_by_mode_approx(spark, small_dir).collect()
    from zonecast.operators.quality import with_mode
    from zonecast.plans.common import modes

    rows = with_mode(players(spark, small_dir), modes(spark, small_dir)).where(F.col(LABEL).isNotNull() & ~F.isnan(LABEL))
    by_family = {}
    for r in rows.select(F.coalesce("family", F.lit("unknown")).alias("f"), LABEL).collect():
        by_family.setdefault(r["f"], []).append(r[LABEL])
    for r in labelled:
        values = by_family[r["family"]]
        assert r["rows"] == len(values)
        for p, key in [(0.25, "q25"), (0.5, "median"), (0.75, "q75")]:
            assert _rank_ok(values, r[key], p)


def test_equation_reproduces_predictions(spark, small_dir):
    equation = ridge.ridge_equation(spark, small_dir).first()
    assert equation["terms"] == 17
    rhs = equation["equation"].split("=", 1)[1]
    preds = ridge.ridge_holdout_predictions(spark, small_dir).withColumn("eq", F.expr(rhs))
    bad = preds.where(F.abs(F.col("eq") - F.col("Prediction_WP")) > 1e-9 * F.greatest(F.lit(1.0), F.abs("Prediction_WP")))
    assert bad.count() == 0


def test_tree_and_forest_searches_and_metrics(spark, small_dir):
    tree_grid = trees.tree_cv_search(spark, small_dir).collect()
    assert sorted(r["maxDepth"] for r in tree_grid) == [14, 15] and sum(r["best"] for r in tree_grid) == 1
    for r in tree_grid:
        assert len(r["fold_rmse"]) == 3 and math.isclose(r["mean_rmse"], sum(r["fold_rmse"]) / 3)
    metrics = trees.tree_holdout_metrics(spark, small_dir).first()
    test = split_rows(spark, small_dir).where("side = 'test'")
    var = test.agg(F.var_pop(LABEL)).first()[0]
    assert metrics["rows"] == test.count() and metrics["rmse"] >= 0
    assert math.isclose(metrics["r2"], 1 - metrics["rmse"] ** 2 / var, rel_tol=1e-9)
    forest_grid = trees.forest_cv_search(spark, small_dir).collect()
    assert sorted(r["maxBins"] for r in forest_grid) == [50, 100]
    forest = trees.forest_holdout_metrics(spark, small_dir).first()
    assert forest["rows"] == metrics["rows"]


def test_tree_rules_leaves_are_training_means(spark, small_dir):
    nodes = trees.tree_rules(spark, small_dir).collect()
    train = split_rows(spark, small_dir).where("side = 'training'")
    leaves = [n for n in nodes if n["is_leaf"]]
    assert sum(n["rows"] for n in leaves) == train.count()
    model = trees.tree_search(spark, small_dir).model
    scored = model.transform(train).groupBy("Prediction_WP").agg(F.avg(LABEL).alias("mean"), F.count(F.lit(1)).alias("rows")).collect()
    by_value = {}
    for leaf in leaves:
        by_value[leaf["prediction"]] = by_value.get(leaf["prediction"], 0) + leaf["rows"]
    assert {r["Prediction_WP"]: r["rows"] for r in scored} == by_value
    assert all(math.isclose(r["mean"], r["Prediction_WP"], rel_tol=1e-9, abs_tol=1e-12) for r in scored)


def test_tree_scores_are_leaf_values(spark, small_dir, con):
    scores = scoring.score_new_players(spark, small_dir)
    leaves = {n["prediction"] for n in trees.tree_rules(spark, small_dir).collect() if n["is_leaf"]}
    got = scores.collect()
    expected = con.execute(
        "SELECT count(*) FROM scoring_players WHERE " + " AND ".join(f'"{c}" IS NOT NULL' for c in FEATURES)
    ).fetchone()[0]
    assert len(got) == expected
    assert all(r["Prediction_WP"] in leaves for r in got)


def test_forest_rules_cover_every_tree(spark, small_dir):
    rows = trees.forest_rules(spark, small_dir).collect()
    assert sorted({r["tree_id"] for r in rows}) == list(range(24))
    assert all(r["depth"] <= 10 for r in rows)


def test_end_to_end_job_scores_the_new_shard_with_the_tuned_tree(spark, small_dir):
    end_to_end = sorted(map(tuple, scoring.notebook_end_to_end(spark, small_dir).collect()))
    direct = sorted(map(tuple, scoring.score_new_players(spark, small_dir).collect()))
    assert end_to_end == direct and len(direct) > 0
    assert spark.catalog.tableExists("project_dataset")
