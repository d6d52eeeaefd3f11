"""Ranks within a match, shared team placements and scores against results, on hand-made rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from zonecast.operators.explore import match_ranks, team_features
from zonecast.plans.scoring import scores_against_results, team_placements
from zonecast.schema import FEATURES, LABEL, PREDICTION
from zonecast.session import run_folder


def present(x):
    return x is not None and not math.isnan(x)


def brute_rank(rows, match, x):
    values = [v for m, v in {(r[0], r[1]): (r[1], r[2]) for r in rows}.values() if m == match and present(v)]
    return sum(v < x for v in values) / max(len(values) - 1, 1) if present(x) else None


def test_ranks_equal_brute_force_in_a_large_match(spark):
    draw = random.Random(3)
    rows = [(f"p{i}", "large", float(draw.randrange(400))) for i in range(900)]
    rows += [("n", "large", None), ("nan", "large", math.nan), ("one", "single", 7.0), ("a", "tie", 1.0), ("b", "tie", 1.0)]
    rows += rows[:50]
    table = spark.createDataFrame(rows, "Id string, matchId string, kills double").repartition(5)
    got = match_ranks(table, run_folder(spark, "ranks"), ["kills"]).collect()
    expected = {(i, m): brute_rank(rows, m, x) for i, m, x in rows}
    assert len(got) == len(rows)
    assert all(r.kills_rank == expected[r.Id, r.matchId] for r in got)


def test_ranks_are_the_same_however_large_a_match_counts(spark):
    draw = random.Random(5)
    rows = [(f"p{i}", f"m{i % 7}" if i % 11 else None, float(draw.randrange(9)) if i % 13 else None) for i in range(400)]
    rows += [("nan", "m1", math.nan), *rows[:30]]
    table = spark.createDataFrame(rows, "Id string, matchId string, kills double")
    expected = sorted((i, m or "", brute_rank(rows, m, x) if m else None, str(x)) for i, m, x in rows)
    for most in (0, 60, 1_000):
        got = match_ranks(table, run_folder(spark, "ranks"), ["kills"], ["kills"], most).collect()
        assert sorted((r.Id, r.matchId or "", r.kills_rank, str(r.kills)) for r in got) == expected


def test_ordinary_matches_are_ranked_after_one_shuffle(spark):
    rows = spark.range(500).selectExpr("string(id) AS Id", "string(id % 9) AS matchId", "double(id % 5) AS kills", "double(id % 3) AS heals")
    ranks = match_ranks(rows, run_folder(spark, "ranks"), ["kills", "heals"])
    plan = ranks._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(matchId") == plan.count("Exchange hashpartitioning") == 1


def test_team_statistics_come_with_the_ranks_and_without_another_shuffle(spark):
    draw = random.Random(8)
    rows = [(f"p{i}", f"t{i % 3}" if i % 10 else None, f"m{i % 7}" if i % 11 else None, float(draw.randrange(9)) if i % 13 else None) for i in range(300)]
    table = spark.createDataFrame([*rows, *rows[:40]], "Id string, groupId string, matchId string, kills double")
    names = ["kills_mean", "kills_max"]
    alone = match_ranks(table, run_folder(spark, "ranks"), ["kills"], ["groupId"])
    teams = {(r.matchId, r.groupId): (r.kills_mean, r.kills_max) for r in team_features(table, ["kills"]).collect() if r.matchId and r.groupId}
    expected = sorted(str((r.Id, r.kills_rank, *teams.get((r.matchId, r.groupId), (None, None)))) for r in alone.collect())
    for most in (0, 45, 1_000):
        got = match_ranks(table, run_folder(spark, "ranks"), ["kills"], most=most, with_team=True)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert sorted(str((r.Id, r.kills_rank, *[r[c] for c in names])) for r in got.collect()) == expected
    assert plan.count("Exchange hashpartitioning(matchId") == plan.count("Exchange hashpartitioning") == 1


def test_teammates_share_a_valid_place(spark):
    players = spark.createDataFrame(
        [("a", "g", "m", 5), ("a", "g", "m", 5), ("b", "g", "m", 5), ("c", "h", "m", 5), ("d", "i", "n", None)],
        "Id string, groupId string, matchId string, maxPlace int",
    )
    scores = spark.createDataFrame([("a", 0.9), ("a", 0.9), ("b", 0.5)], f"Id string, {PREDICTION} double")
    got = {r.Id: (r[PREDICTION], r[LABEL]) for r in team_placements(players, scores).collect()}
    assert got == {"a": (0.9, 0.75), "b": (0.5, 0.75), "c": (None, 0.5), "d": (None, 0.0)}


def test_scores_against_results_count_each_player_once(spark):
    ids = spark.createDataFrame(
        [("a", "g", 1.0), ("a", "g", 1.0), ("b", "h", 1.0), ("c", "i", 1.0), ("d", "g", math.nan)], "Id string, groupId string, x double"
    )
    players = ids.select("Id", "groupId", F.lit("m").alias("matchId"), *[F.col("x").alias(c) for c in FEATURES])
    scores = ids.select("Id", F.lit(0.5).alias(PREDICTION))
    results = spark.createDataFrame([("g", "m", 0.9), ("h", "m", 0.3), ("i", "m", math.nan)], f"groupId string, matchId string, {LABEL} double")
    row = scores_against_results(players, scores, results).first()
    assert (row.rows, row.unlabelled) == (2, 1)
    assert row.rmse == pytest.approx(math.sqrt((0.16 + 0.04) / 2))
    assert row.r2 == pytest.approx(1 - 0.2 / 0.18)
