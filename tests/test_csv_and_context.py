"""Scoring and training from CSV files, team features, places, model refresh."""

import math

import pytest
from pyspark.sql import functions as F

from zonecast.operators.explore import team_features
from zonecast.plans import profile, ridge, scoring
from zonecast.plans.common import forget, players, scoring_players
from zonecast.plans.scoring import nearest_place
from zonecast.schema import FEATURES, TRAINING_COLUMNS
from zonecast.sources.tables import read_csv_inferred


def test_models_follow_the_table(spark, small_dir, tmp_path):
    path = str(tmp_path / "player_stats.parquet")
    rows = players(spark, small_dir)
    rows.write.parquet(path)
    weights = lambda: sorted(map(tuple, ridge.ridge_coefficients(spark, str(tmp_path)).collect()))
    first = weights()
    assert weights() == first
    rows.withColumn("winPlacePerc", 1 - F.col("winPlacePerc")).write.mode("overwrite").parquet(path)
    assert weights() != first
    forget(spark, str(tmp_path))


def test_schema_report_reads_the_stored_table(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "kills int, name string").write.parquet(str(tmp_path / "player_stats.parquet"))
    assert [tuple(r) for r in profile.schema_report(spark, str(tmp_path)).collect()] == [(1, "kills", "int"), (2, "name", "string")]


def test_csv_scores_equal_table_scores(spark, small_dir, tmp_path):
    path = str(tmp_path / "new")
    new = scoring_players(spark, small_dir)
    new.withColumn("walkDistance", F.expr("CASE WHEN crc32(Id) % 50 > 0 THEN walkDistance END")).write.csv(path, header=True)
    with pytest.raises(ValueError, match="lack a feature"):
        scoring.score_csv(spark, small_dir, path)
    got = sorted(map(tuple, scoring.score_csv(spark, small_dir, path, skip_nulls=True).collect()))
    want = scoring.score_new_players(spark, small_dir).where("crc32(Id) % 50 > 0")
    assert got == sorted(map(tuple, want.collect()))


def test_ids_of_digits_stay_text(spark, tmp_path):
    path = tmp_path / "ids.csv"
    path.write_text("Id,kills\n00000000000012,3\n")
    assert tuple(read_csv_inferred(spark, str(path), text_columns=["Id"]).first()) == ("00000000000012", 3)


def test_training_from_csv_counts_rows(spark, small_dir, tmp_path):
    rows = players(spark, small_dir).select(*TRAINING_COLUMNS).where("killPoints IS NULL OR length(killPoints) < 5")
    rows.repartition(3).write.csv(str(tmp_path / "files"), header=True)
    got = ridge.train_from_csv(spark, str(tmp_path / "files")).first()
    assert got.files == 3 and got.file_rows == rows.count()
    assert got.modelling_rows == got.training_rows + got.test_rows > 0 and 0 < got.rmse < 1


def test_team_features_skip_missing_values_and_copies(spark):
    rows = [("m", "g", 1.0), ("m", "g", 1.0), ("m", "g", 4.0), ("m", "g", None), ("m", "g", math.nan), ("m", "h", None)]
    got = {r.groupId: tuple(r)[2:] for r in team_features(spark.createDataFrame(rows, "matchId string, groupId string, kills double"), ["kills"]).collect()}
    assert got == {"g": (2.5, 4.0), "h": (None, None)}


def test_nearest_place(spark):
    rows = [(0.49, 3, 0.5), (0.25, 3, 0.5), (-2.0, 3, 0.0), (1.7, 3, 1.0), (0.9, 1, 0.0), (0.9, None, 0.0), (math.nan, 3, None)]
    got = spark.createDataFrame(rows, "p double, m int, want double").select(nearest_place(F.col("p"), F.col("m")), "want").collect()
    assert all(r[0] == r[1] for r in got)


def test_scoring_input_check_finds_each_fault(spark, tmp_path):
    columns = {c: 1 for c in FEATURES if c != "boosts"} | {"kills": "many"}
    rows = [{"Id": "a", **columns}, {"Id": "b", **columns, "heals": None}]
    schema = "Id string, " + ", ".join(f"{c} {'string' if c == 'kills' else 'int'}" for c in columns)
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "scoring_players.parquet"))
    got = {r["column"]: r for r in scoring.scoring_input_check(spark, str(tmp_path)).collect()}
    assert not got["boosts"]["present"] and not got["kills"]["numeric"] and got["heals"]["nulls"] == 1
    assert got["*"]["rows_unscorable"] == 2
