"""Retraining after uploads, against separate fits on the same rows."""

import random

import pytest
from pyspark.sql import functions as F

from zonecast.operators import models as M
from zonecast.operators.evaluate import regression_metrics
from zonecast.plans import ridge, updates
from zonecast.plans.common import players, stat_lines
from zonecast.plans.ingest import quarantine_bad_lines
from zonecast.plans.scoring import score_with_ridge
from zonecast.schema import FEATURES, LABEL, PREDICTION
from zonecast.session import shared_root


def test_backtest_equals_separate_fits(spark):
    draw = random.Random(8)
    schema = ", ".join(f"{c} double" for c in [*FEATURES, LABEL])

    def table(n, slope):
        rows = []
        for _ in range(n):
            x = [draw.random() for _ in FEATURES]
            rows.append((*x, slope * x[0] + x[1] + draw.gauss(0, 0.1)))
        return spark.createDataFrame(rows, schema)

    start, days = table(80, 1.0), {3: table(60, 2.0), 5: table(40, 2.0), 9: table(30, 2.0)}
    arriving = None
    for day, rows in days.items():
        rows = rows.withColumn("day", F.lit(day))
        arriving = rows if arriving is None else arriving.union(rows)
    got = updates.backtest(start, arriving, 0.15)
    frozen, known = M.ridge_pipeline(0.15).fit(start), start
    assert [r[:3] for r in got] == [(3, 60, 80), (5, 40, 140), (9, 30, 180)]
    assert got[0][3] == got[0][4]
    for (_, _, _, old, new), rows in zip(got, days.values()):
        for found, model in ((old, frozen), (new, M.ridge_pipeline(0.15).fit(known))):
            assert found == pytest.approx(regression_metrics(M.predict(model, rows, keep=[LABEL])).first()["rmse"], abs=1e-9)
        known = known.union(rows)
    assert updates.backtest(start.limit(0), arriving, 0.15) == [] == updates.backtest(start, arriving.limit(0), 0.15)


def test_days_of_uploads(spark, small_dir):
    rows = updates.daily_retrain_backtest(spark, small_dir).orderBy("day").collect()
    training = ridge.train_rows(spark, small_dir).count()
    lines = stat_lines(spark, small_dir)
    first_days = lines.where("line_no > 0").groupBy("shard", "line_no").agg(F.to_date(F.min("received_at")).alias("day"))
    assert rows and {r.day for r in rows} <= {r.day for r in first_days.select("day").distinct().collect()}
    for r in rows:
        assert r.training_rows == training
        training += r.lines
    again = lines.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 40 DAYS"))
    count = lambda table: {tuple(r) for r in updates.usable_lines(table).groupBy("day").count().collect()}
    assert count(lines.union(again)) == count(lines)


def test_update_writes_every_step(spark, small_dir, monkeypatch):
    opened = []
    folder_of = updates.output_folder
    monkeypatch.setattr(updates, "output_folder", lambda *a: opened.append(folder_of(*a)) or opened[-1])
    scores = updates.uploads_to_scores(spark, small_dir)
    [folder] = opened
    assert folder.startswith(shared_root(spark)) and scores.columns == ["Id", PREDICTION]
    assert scores.count() == score_with_ridge(spark, small_dir).count()
    assert spark.read.parquet(f"{folder}/set_aside").exceptAll(quarantine_bad_lines(spark, small_dir)).isEmpty()

    # Without clean lines the player table only loses its repeated rows.
    monkeypatch.setattr(updates, "stat_lines", lambda *a: stat_lines(*a).where("line_no = 0"))
    plain = {r.Id: r[PREDICTION] for r in updates.uploads_to_scores(spark, small_dir).collect()}
    assert spark.read.parquet(f"{opened[1]}/players/rows").count() == players(spark, small_dir).distinct().count()
    assert plain.keys() == {r.Id for r in scores.select("Id").collect()}


def test_lines_set_aside_have_no_effect(spark, small_dir):
    """All copies of a line are judged alike."""
    kept = updates.well_formed_lines(stat_lines(spark, small_dir)).select("shard", "line_no").distinct()
    bad = quarantine_bad_lines(spark, small_dir)
    every = stat_lines(spark, small_dir).where("line_no > 0").select("shard", "line_no").distinct()
    assert kept.join(bad, ["shard", "line_no"]).isEmpty() and kept.count() + bad.count() == every.count()
