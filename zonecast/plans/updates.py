"""Keeping the model up to date as uploads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators import models as M
from zonecast.operators.merge import PlayerTable
from zonecast.operators.prepare import complete_row, modelling_rows, with_split
from zonecast.plans import ridge
from zonecast.plans.common import output_folder, players, scoring_players, stat_lines, written
from zonecast.plans.scoring import score_batch
from zonecast.schema import FEATURES, LABEL
from zonecast.sources.lines import classify_lines, incoming_player_lines, parse_declared, unique_data_lines, well_formed_lines

BACKTEST = "day date, lines long, training_rows long, frozen_rmse double, retrained_rmse double"
DAY_MICROS = 86_400_000_000


def uploads_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole update after an upload: merge the clean lines, retrain, score.

    The run's folder keeps the lines set aside with their reason (``set_aside``), the
    merged player table (``players``), the fitted model (``model``) and the scores
    of the new players (``scores``), which are returned.
    """
    folder, lines = output_folder(spark, "update"), stat_lines(spark, data_dir)
    bad = classify_lines(lines).where(F.col("reason").isNotNull())
    written(bad.select("shard", "line_no", "reason", "line"), f"{folder}/set_aside")
    table = PlayerTable.create(spark, f"{folder}/players", players(spark, data_dir))
    table.merge(incoming_player_lines(well_formed_lines(lines)))
    rows = with_split(modelling_rows(table.read_training_columns()))
    model = M.ridge_pipeline(ridge.REG_PARAM).fit(rows.where(F.col("side") == "training").select(*FEATURES, LABEL))
    model.write().save(f"{folder}/model")
    return written(score_batch(model, scoring_players(spark, data_dir)), f"{folder}/scores")


def usable_lines(lines: DataFrame) -> DataFrame:
    """Features, label and day (since 1970, UTC) of every complete uploaded line.

    A line that arrives repeatedly counts once, on the day it first came.
    """
    data = unique_data_lines(lines).where("line != ''")
    day = F.floor(F.unix_micros("received_at") / DAY_MICROS).cast("int")
    return parse_declared(data.withColumn("day", day), keep=["day"]).where(complete_row()).select("day", *FEATURES, LABEL)


def backtest(training: DataFrame, arriving: DataFrame, reg_param: float) -> list[tuple]:
    """(day, lines, training rows, frozen error, retrained error) for each day of ``arriving``.

    One Gram matrix per day holds all that fits and errors need. A day's model is
    solved from the sum of the earlier ones, so the rows are read once, however
    many days there are.
    """
    shift = M.column_means(training)
    start = M.gram_by_group(training.withColumn("part", F.lit(0)), "part", shift=shift)
    if not start:
        return []
    known, rows = start[0], []
    frozen = M.ridge_from_gram(known, reg_param)
    for day, gram in sorted(M.gram_by_group(arriving, "day", shift=shift).items()):
        errors = [(M.sse_from_gram(gram, *model) / gram[0, 0]) ** 0.5 for model in (frozen, M.ridge_from_gram(known, reg_param))]
        rows.append((day, round(gram[0, 0]), round(known[0, 0]), *map(float, errors)))
        known = known + gram
    return rows


def daily_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether daily retraining pays: for each day of uploads, the error of the
    unchanged ridge model beside one retrained on all that came before that day.
    Without training rows there is no model and no row."""
    found = backtest(ridge.train_rows(spark, data_dir), usable_lines(stat_lines(spark, data_dir)), ridge.REG_PARAM)
    table = spark.createDataFrame(found, BACKTEST.replace("day date", "day int"))
    return table.withColumn("day", F.date_from_unix_date("day"))
