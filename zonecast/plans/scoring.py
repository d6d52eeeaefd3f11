"""Scoring new players: input checks, ridge and tree scores, mode-partitioned
output, and the full job from training statistics to scores."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.columns import present_or_null
from zonecast.operators import models as M
from zonecast.operators.evaluate import metric_columns
from zonecast.operators.quality import with_mode
from zonecast.plans import explore, ridge, trees
from zonecast.plans.common import forget, modes, output_folder, scoring_players, written
from zonecast.schema import FEATURES, LABEL, MODELLING_VIEW, PREDICTION, RESIDUALS_VIEW
from zonecast.sources.tables import read_csv_inferred, read_table, register_view, run_sql

log = logging.getLogger("zonecast.scoring")

NUMERIC_TYPES = ("int", "bigint", "float", "double")


def scorable(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Rows with every feature present; other columns and the label are not needed."""
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def score_batch(model: PipelineModel, df: DataFrame, id_cols: list[str] = ("Id",)) -> DataFrame:
    """(id, Prediction_WP) for the scorable rows of a new table; not clipped."""
    typed = df.select(*id_cols, *[F.col(c).cast("double").alias(c) for c in FEATURES])
    return M.predict(model, scorable(typed), keep=list(id_cols))


def scoring_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns present, of a usable type, and their null counts."""
    df = scoring_players(spark, data_dir)
    types = dict(df.dtypes)
    required = ["Id", *FEATURES]
    present = [c for c in required if c in types]
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in present]
    any_null = F.lit(False)
    for c in present:
        any_null = any_null | F.col(c).isNull()
    missing = [c for c in required if c not in types]
    unscorable = F.lit(True) if missing else any_null
    counts = df.agg(*aggs, F.count_if(unscorable).alias("_unscorable"))
    structs = []
    for c in required:
        kind = types.get(c)
        numeric = (kind == "string") if c == "Id" else (kind in NUMERIC_TYPES)
        structs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(kind is not None).alias("present"),
                F.lit(kind).cast("string").alias("type"),
                F.lit(bool(numeric)).alias("numeric"),
                (F.col(f"n_{c}") if kind is not None else F.lit(None).cast("bigint")).alias("nulls"),
                F.lit(None).cast("bigint").alias("rows_unscorable"),
            )
        )
    structs.append(
        F.struct(
            F.lit("*").alias("column"),
            F.lit(None).cast("boolean").alias("present"),
            F.lit(None).cast("string").alias("type"),
            F.lit(None).cast("boolean").alias("numeric"),
            F.lit(None).cast("bigint").alias("nulls"),
            F.col("_unscorable").alias("rows_unscorable"),
        )
    )
    return counts.select(F.inline(F.array(*structs)))


def score_with_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge scores for the new shard; rows with a null feature are left out."""
    return score_batch(ridge.ridge_model(spark, data_dir), scoring_players(spark, data_dir))


def score_new_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned-tree scores of the new shard, written; rows with a null feature
    are skipped and their count is logged and written beside the scores."""
    model = trees.tree_search(spark, data_dir).model
    return _score_and_report(spark, model, scoring_players(spark, data_dir), output_folder(spark, "tree_scores"))


def _score_and_report(spark: SparkSession, model: PipelineModel, df: DataFrame, root: str) -> DataFrame:
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.coalesce(F.array_min(F.array(*[F.col(c).isNotNull() for c in FEATURES])), F.lit(False))).alias(
            "skipped_null_feature"
        ),
    )
    report = written(counts, f"{root}/report").first()
    log.warning("scoring skipped %d of %d rows for a null feature", report["skipped_null_feature"], report["rows"])
    return written(score_batch(model, df), f"{root}/scores")


def score_csv(spark: SparkSession, data_dir: str, csv_path: str, skip_nulls: bool = False) -> DataFrame:
    """Score a CSV file of new players with the tuned tree.

    Names come from the file's header and types from its data; ids keep their
    text. A row without a value in one of the features is an error before any
    score is written, unless ``skip_nulls`` asks to leave such rows out and report
    their number.
    """
    rows = read_csv_inferred(spark, csv_path, text_columns=["Id"])
    if not skip_nulls:
        complete = scorable(rows)
        lacking = rows.count() - complete.count()
        if lacking:
            raise ValueError(f"{lacking} rows lack a feature; pass skip_nulls to leave them out")
    return _score_and_report(spark, trees.tree_search(spark, data_dir).model, rows, output_folder(spark, "csv_scores"))


def calibrated_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge scores moved to the nearest percentile that the player's match can have.

    With m places the valid values are k / (m - 1). The number of places is the
    largest one recorded for the match, so it takes no window over a match.
    """
    new = scoring_players(spark, data_dir)
    scored = score_batch(ridge.ridge_model(spark, data_dir), new, ["Id", "matchId"]).join(match_places(new), "matchId", "left")
    return scored.select("Id", "matchId", "max_place", PREDICTION, nearest_place(F.col(PREDICTION), F.col("max_place")).alias("calibrated"))


def match_places(players: DataFrame) -> DataFrame:
    """The largest number of places recorded for each match."""
    return players.groupBy("matchId").agg(F.max("maxPlace").cast("int").alias("max_place"))


def nearest_place(score: Column, places: Column) -> Column:
    """The nearest of 0, 1/(places-1), ..., 1; halves go up and NaN gives null."""
    steps = F.greatest(F.coalesce(places, F.lit(1)) - 1, F.lit(0))
    chosen = F.least(F.greatest(F.floor(score * steps + 0.5), F.lit(0)), steps)
    return F.when(~F.isnan(score), F.when(steps > 0, chosen / steps).otherwise(F.lit(0.0)))


def team_placements(players: DataFrame, scores: DataFrame) -> DataFrame:
    """One valid placement per player, shared by the team.

    A team's score is the mean over its scored players, each counted once, moved
    to the nearest valid value of the match. A team without any score is placed
    in the middle.
    """
    each = scores.groupBy("Id").agg(F.max(PREDICTION).alias(PREDICTION))
    scored = players.groupBy("Id").agg(F.min(F.struct("groupId", "matchId")).alias("team")).select("Id", "team.*").join(each, "Id", "left")
    teams = scored.groupBy("groupId", "matchId").agg(F.coalesce(F.avg(PREDICTION), F.lit(0.5)).alias("score"))
    placed = teams.join(match_places(players), "matchId", "left").select(
        "groupId", "matchId", nearest_place(F.col("score"), F.col("max_place")).alias(LABEL)
    )
    return scored.join(placed, ["groupId", "matchId"]).select("Id", "groupId", "matchId", PREDICTION, LABEL)


def placement_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final placements of the new shard from the tuned tree, also written as CSV."""
    root = output_folder(spark, "submission")
    placed = written(team_placements(scoring_players(spark, data_dir), score_new_players(spark, data_dir)), f"{root}/placements")
    placed.select("Id", LABEL).write.csv(f"{root}/csv", header=True)
    return placed


def scores_against_results(players: DataFrame, scores: DataFrame, results: DataFrame) -> DataFrame:
    """rows, unlabelled, rmse and r2 of scores once the teams' results are known.

    Every scored player counts once; players with a NaN feature are left out.
    """
    spoiled = F.exists(F.array(*[F.col(c).cast("double") for c in FEATURES]), F.isnan)
    teams = players.groupBy("Id").agg(
        F.min(F.struct("groupId", "matchId")).alias("team"), F.max(F.coalesce(spoiled, F.lit(False))).alias("spoiled")
    )
    labels = results.groupBy("groupId", "matchId").agg(F.max(present_or_null(LABEL)).alias(LABEL))
    each = scores.groupBy("Id").agg(F.max(PREDICTION).alias(PREDICTION))
    known = teams.where("NOT spoiled").select("Id", "team.*").join(each, "Id").join(labels, ["groupId", "matchId"], "left")
    rows, rmse, r2 = metric_columns()
    return known.agg(rows, F.count_if(F.col(LABEL).isNull()).alias("unlabelled"), rmse, r2)


def new_shard_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the tree and ridge scores on the new shard beside the held-out error."""
    new, results = scoring_players(spark, data_dir), read_table(spark, data_dir, "team_results")

    def report(name: str, model: PipelineModel, holdout: DataFrame) -> DataFrame:
        promised = holdout.first()["rmse"]
        found = scores_against_results(new, score_batch(model, new), results)
        return found.select(F.lit(name).alias("model"), "*", F.lit(promised).cast("double").alias("holdout_rmse"))

    tree = report("tree", trees.tree_search(spark, data_dir).model, trees.tree_holdout_metrics(spark, data_dir))
    return tree.union(report("ridge", ridge.ridge_model(spark, data_dir), ridge.ridge_holdout_metrics(spark, data_dir)))


def score_and_write_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge scores written to a folder partitioned by canonical mode."""
    raw = scoring_players(spark, data_dir)
    scored = M.predict(
        ridge.ridge_model(spark, data_dir),
        scorable(raw.select("Id", "matchType", *[F.col(c).cast("double").alias(c) for c in FEATURES])),
        keep=["Id", "matchType"],
    )
    by_mode = with_mode(scored, modes(spark, data_dir)).select("mode", "Id", PREDICTION)
    path = output_folder(spark, "ridge_scores_by_mode")
    by_mode.write.mode("overwrite").partitionBy("mode").parquet(path)
    return spark.read.schema(f"Id string, {PREDICTION} double, mode string").parquet(path).select("mode", "Id", PREDICTION)


def notebook_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full job: read under the declared schema, clean, explore, fit and
    tune three models, evaluate, and score the new shard with the tuned tree.

    All models are fitted anew. Side outputs (band counts and the model
    comparison) and both tuned models are saved in the run's own folder.
    """
    forget(spark, data_dir)
    explore.prepare_modelling_view(spark, data_dir)
    null_labels = run_sql(spark, f"SELECT count(*) AS n FROM {MODELLING_VIEW} WHERE winPlacePerc IS NULL").first()["n"]
    log.warning("modelling view holds %d null labels", null_labels)
    root = output_folder(spark, "end_to_end")
    written(explore.split_train_test(spark, data_dir), f"{root}/split")
    written(ridge.ridge_coefficients(spark, data_dir), f"{root}/ridge_coefficients")
    register_view(ridge.holdout_residuals(spark, data_dir), RESIDUALS_VIEW)
    bands = run_sql(spark, f"SELECT band, count(*) AS count FROM {RESIDUALS_VIEW} GROUP BY band")
    written(bands, f"{root}/band_counts")
    written(trees.tree_cv_search(spark, data_dir), f"{root}/tree_search")
    written(trees.forest_cv_search(spark, data_dir), f"{root}/forest_search")
    for name, search in (("tree", trees.tree_search), ("forest", trees.forest_search)):
        search(spark, data_dir).model.write().save(f"{root}/{name}_model")
    written(trees.compare_models(spark, data_dir), f"{root}/model_comparison")
    return score_new_players(spark, data_dir)
