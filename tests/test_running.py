"""Running totals, feature values and standings against plain loops."""

import os
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from zonecast.operators.running import running_totals
from zonecast.plans import effects, ridge, standings, trees
from zonecast.plans.common import scoring_players
from zonecast.plans.scoring import match_places, score_with_ridge
from zonecast.schema import FEATURES, LABEL, PREDICTION
from zonecast.session import run_folder


def test_totals_equal_a_plain_loop(spark):
    draw = random.Random(4)
    rows = [("large", i, draw.randrange(5)) for i in range(3_000)] + [(None, 1, 2), (None, 2, 3), ("single", 0, 7)]
    table = spark.createDataFrame(draw.sample(rows, len(rows)), "name string, at int, n int")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        got = {(r.name, r.at): (r.before, r.total) for r in running_totals(table, ["name"], ["at"], "n", run_folder(spark, "totals")).collect()}
    finally:
        spark.conf.set(merging, before)
    want = {}
    for name, own in groupby(rows, lambda r: r[0]):
        own, seen = list(own), 0
        for _, at, n in own:
            want[name, at] = (seen, sum(r[2] for r in own))
            seen += n
    assert got == want


def test_spread_values_are_exact_quantiles(spark):
    draw = random.Random(5)
    columns = {"kills": [float(draw.choice([0, 0, 0, 1, 2, 9])) for _ in range(137)], "boosts": [draw.random() for _ in range(137)]}
    table = spark.createDataFrame(list(zip(*columns.values())), "kills double, boosts double")
    got = sorted(tuple(r) for r in effects.spread_values(table, list(columns), 10, run_folder(spark, "values")).collect())
    want = {(name, min(v for v in x if sum(u <= v for u in x) * 10 >= k * len(x))) for name, x in columns.items() for k in range(11)}
    assert got == sorted(want)


def test_curves_follow_the_models(spark, small_dir):
    rows = effects.feature_effect_curves(spark, small_dir).collect()
    weights = {r.term: r.weight for r in ridge.ridge_coefficients(spark, small_dir).collect()}
    test = ridge.test_rows(spark, small_dir)
    mean = test.agg(*[F.avg(c).alias(c) for c in FEATURES]).first()
    centre = weights["intercept"] + sum(weights[c] * mean[c] for c in FEATURES)
    assert {(r.model, r.feature) for r in rows} == {(m, c) for m in ("ridge", "tree") for c in FEATURES}
    for r in rows:
        if r.model == "ridge":
            assert r.mean_prediction == pytest.approx(centre + weights[r.feature] * (r.value - mean[r.feature]), abs=1e-9)
    [[feature, value, found]] = [r[1:] for r in rows if r.model == "tree" and r.feature == "walkDistance"][3:4]
    model = trees.tree_search(spark, small_dir).model
    assert found == pytest.approx(model.transform(test.withColumn(feature, F.lit(value))).agg(F.avg(PREDICTION)).first()[0])


def test_every_team_gets_a_place_of_its_own(spark):
    scored = spark.createDataFrame(
        [("m", "a", "1", True, 0.5), ("m", "a", "1", True, 0.5), ("m", "a", "2", False, 0.9), ("m", "b", "3", True, 0.5), ("m", None, "4", False, 2e30),
         ("m", "c", "5", True, 0.1), ("m", "c", "6", True, 0.3), ("n", "d", None, False, 0.2), (None, "e", "7", True, 0.2)],
        f"matchId string, groupId string, Id string, complete boolean, {PREDICTION} double",
    )
    places = spark.createDataFrame([("m", 3), ("n", None)], "matchId string, max_place int")
    got = {(r.matchId, r.groupId): (r.players, r.place, r[LABEL]) for r in standings.placed_teams(standings.team_scores(scored), places, run_folder(spark, "places")).collect()}
    assert got == {
        ("m", None): (1, 1, 1.0), ("m", "a"): (2, 2, 0.5), ("m", "b"): (1, 3, 0.5), ("m", "c"): (2, 4, 0.0), ("n", "d"): (0, 1, 0.0), (None, "e"): (1, 1, 0.0),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_standings_of_new_matches(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    if not os.path.isdir(data):
        pytest.skip(f"no folder {folder}")
    new, rows = scoring_players(spark, data), standings.match_standings(spark, data).collect()
    assert len(rows) == new.select("matchId", "groupId").distinct().count() == len({(r.matchId, r.groupId) for r in rows})
    most = {r.matchId: r.max_place for r in match_places(new).collect()}
    for match, teams in groupby(sorted(rows, key=lambda r: (r.matchId or "", r.place)), lambda r: r.matchId or ""):
        teams = list(teams)
        assert [t.place for t in teams] == list(range(1, len(teams) + 1))
        assert [-t.score for t in teams] == sorted(-t.score for t in teams)
        assert match not in most or all(t[LABEL] * max((most[match] or 1) - 1, 1) == pytest.approx(round(t[LABEL] * max((most[match] or 1) - 1, 1))) for t in teams)
    each = score_with_ridge(spark, data).distinct().groupBy("Id").agg(F.count("*").alias("n"), F.max(PREDICTION).alias("p")).where("n = 1 AND NOT isnan(p)")
    alone = new.distinct().groupBy("matchId", "groupId").agg(F.count("*").alias("n"), F.max("Id").alias("Id")).where("n = 1").join(each.drop("n"), "Id")
    scores = {(r.matchId, r.groupId): r.score for r in rows}
    assert all(scores[r.matchId, r.groupId] == pytest.approx(r.p, abs=1e-9) for r in alone.collect())
