"""Preparation and exploration jobs: the modelling view, label audit,
candidate screening, correlations, drift, vectors, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators import explore
from zonecast.operators.explore import match_ranks, team_features
from zonecast.operators.prepare import (
    complete_row,
    drop_columns,
    feature_arrays,
    modelling_rows,
    modelling_view,
    random_side,
    split_side,
)
from zonecast.plans.common import output_folder, players, scoring_players, split_rows, written
from zonecast.schema import (
    FEATURES,
    FIRST_DROP,
    LABEL,
    MODELLING_COLUMNS,
    MODELLING_VIEW,
    PAIR_CANDIDATES,
    SCREEN_CANDIDATES,
)
from zonecast.sources.tables import register_view


def prepare_modelling_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune to the 17 modelling columns, drop incomplete rows, register the view."""
    view = modelling_view(players(spark, data_dir))
    register_view(view, MODELLING_VIEW)
    return spark.table(MODELLING_VIEW)


def feature_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of the 16 features tells about the label, in bits, also where it is not linear."""
    return explore.shared_information(modelling_view(players(spark, data_dir)), FEATURES)


def null_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null labels and row counts before and after cleaning, in one pass."""
    p = players(spark, data_dir)
    kept = complete_row()
    counts = p.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col(LABEL).isNull()).alias("raw_nulls"),
        F.count_if(kept).alias("model_rows"),
        F.count_if(kept & F.col(LABEL).isNull()).alias("model_nulls"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("raw").alias("stage"), F.col("raw_nulls").alias("null_labels"), F.col("raw_rows").alias("rows")),
                F.struct(
                    F.lit("modelling").alias("stage"),
                    F.col("model_nulls").alias("null_labels"),
                    F.col("model_rows").alias("rows"),
                ),
            )
        )
    )


def feature_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six candidates paired with the label, every row after the first drop."""
    first = drop_columns(players(spark, data_dir), FIRST_DROP)
    return explore.feature_label_pairs(first, PAIR_CANDIDATES)


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each candidate with the label, a weak flag (|corr| < 0.1)
    and a rank: which columns to drop before modelling."""
    return explore.screen_features(players(spark, data_dir), SCREEN_CANDIDATES)


def feature_binned_label_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean label per equal-width bin of each candidate feature: the shape of
    the relation, linear or not."""
    return explore.binned_label_means(players(spark, data_dir), SCREEN_CANDIDATES)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of every ordered pair of the 16 features and the
    label over the modelling rows."""
    return explore.correlation_matrix(spark, modelling_view(players(spark, data_dir)), MODELLING_COLUMNS)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of each feature in training and scoring data, and the mean
    shift in training standard deviations."""
    return explore.drift(players(spark, data_dir), scoring_players(spark, data_dir), FEATURES)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling rows with their 16 features packed into an ordered array."""
    return feature_arrays(modelling_rows(players(spark, data_dir)))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side and modelling row count per Id. The sides are kept, with the two
    columns in use, until the counts are written."""
    sides = split_rows(spark, data_dir).select("Id", "side").persist()
    counts = written(sides.groupBy("Id", "side").agg(F.count(F.lit(1)).alias("rows")), output_folder(spark, "split"))
    sides.unpersist()
    return counts


def match_split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by match: every group and player of a match on the match's side."""
    rows = modelling_rows(players(spark, data_dir), keep=["matchId", "groupId"])
    return rows.groupBy("matchId").agg(
        F.first(split_side("matchId")).alias("side"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("groupId").alias("groups"),
    )


def assign_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold and modelling row count per training Id."""
    rows = split_rows(spark, data_dir).where(F.col("side") == "training")
    return rows.groupBy("Id").agg(F.first("fold").alias("fold"), F.count(F.lit(1)).alias("rows"))


def random_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the seeded random 15/85 split, in one pass."""
    rows = random_side(modelling_rows(players(spark, data_dir)))
    return rows.groupBy("side").agg(F.count(F.lit(1)).alias("rows"))


def group_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's features beside the mean and maximum of the player's team."""
    rows = players(spark, data_dir)
    team = team_features(rows)
    stats = [c for c in team.columns if c not in ("matchId", "groupId")]
    return rows.join(team, ["matchId", "groupId"]).select("Id", "groupId", "matchId", *FEATURES, *stats, LABEL)


def match_rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each player stands within the match on every feature, from 0 to 1."""
    return match_ranks(players(spark, data_dir), output_folder(spark, "match_ranks"))
