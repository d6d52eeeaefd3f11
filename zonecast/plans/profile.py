"""Profiling and data-quality jobs over the player table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.columns import is_present
from zonecast.operators import explore, quality
from zonecast.plans.common import modes, output_folder, players, written
from zonecast.schema import DOUBLE_COLUMNS, LABEL, MODELLING_COLUMNS, SEED, TRAINING_COLUMNS
from zonecast.sources.tables import preview, read_table, schema_report as schema_rows


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types that the stored player table really has, in order."""
    return schema_rows(spark, read_table(spark, data_dir, "player_stats"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows ordered by Id, then every other column (nulls first)."""
    return preview(
        players(spark, data_dir),
        n=20,
        order_by=TRAINING_COLUMNS,
        columns=["Id", "matchId", "kills", "walkDistance", "winPlacePerc"],
    )


def distinct_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows removed, with the number of copies; table written."""
    deduped = written(quality.distinct_rows(players(spark, data_dir)), output_folder(spark, "distinct_players"))
    return deduped.select("Id", "matchId", "kills", "winPlacePerc", "copies")


def conflicting_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players recorded more than once with different values, and which columns
    differ: what a key-based merge has to resolve."""
    return quality.conflicting_rows(players(spark, data_dir))


def validate_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking any data-dictionary rule; failing and passing rows are
    written to separate tables. Each reads the compressed table anew, which is
    much smaller than a kept copy of all its columns."""
    checked = players(spark, data_dir).withColumn("failed", quality.validation_failures(players(spark, data_dir)))
    root = output_folder(spark, "player_validation")
    written(checked.where(F.size("failed") == 0).drop("failed"), f"{root}/passing")
    failing = written(checked.where(F.size("failed") > 0), f"{root}/quarantine")
    return failing.select("Id", "failed")


def match_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, matches and share of rows per canonical game mode, with its family
    and perspective ('unknown' for unmatched text)."""
    return quality.mode_mix(players(spark, data_dir), modes(spark, data_dir))


def rating_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating columns with their missing-value markers turned into nulls."""
    return quality.rating_sentinels(players(spark, data_dir))


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match over distinct rows: players, groups, recorded group counts,
    duration and label range."""
    return quality.match_summary(players(spark, data_dir))


def group_label_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams whose members carry different finishing percentiles, which the
    label definition rules out."""
    return quality.group_label_disagreement(players(spark, data_dir))


def label_placement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match: labels checked and those that are not a whole-place percentile
    of the match's worst place."""
    return quality.label_placement(players(spark, data_dir))


def kill_rank_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match: ranked players, shared kill places, and rows ranked better than
    some player of the match with more kills."""
    return quality.kill_rank(players(spark, data_dir))


def killpoints_text_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which text forms the kill-rating column takes (integers, padded, decimals,
    markers, junk) and how many rows each has."""
    return quality.text_forms(players(spark, data_dir))


def top_matches_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten matches with most rows and their share: the skew per-match work
    must absorb."""
    return quality.top_by_rows(players(spark, data_dir))


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per game family and tenth of the finishing percentile."""
    return quality.label_buckets(players(spark, data_dir), modes(spark, data_dir))


def group_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams per canonical mode and size, flagging teams larger than the mode's
    team size (oversized) next to partial ones."""
    return quality.group_sizes(players(spark, data_dir), modes(spark, data_dir))


def distinct_players_per_mode_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct players and matches per mode."""
    return (
        quality.with_mode(players(spark, data_dir), modes(spark, data_dir))
        .groupBy("mode")
        .agg(
            F.approx_count_distinct("Id", rsd).alias("players_est"),
            F.approx_count_distinct("matchId", rsd).alias("matches_est"),
        )
    )


def label_median_by_mode_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the label per game family (exact row counts)."""
    labelled = quality.with_mode(players(spark, data_dir).where(is_present(LABEL)), modes(spark, data_dir))
    q = F.percentile_approx(LABEL, [0.25, 0.5, 0.75], 10000)
    return (
        labelled.withColumn("family", F.coalesce("family", F.lit("unknown")))
        .groupBy("family")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("family", "rows", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"))
    )


def stratified_sample_by_mode(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """A seeded sample that keeps each row of every game mode with the same chance."""
    sample = players(spark, data_dir).select("Id", "matchType", LABEL).where(F.rand(SEED) < fraction)
    return quality.with_mode(sample, modes(spark, data_dir)).select("Id", "mode", LABEL)


def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls, NaNs, mean, sample standard deviation, min and max of every
    double column of the player table."""
    return explore.summary_stats(players(spark, data_dir), DOUBLE_COLUMNS)


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of every feature and
    the label, from mergeable sketches in one pass."""
    return explore.quantiles(players(spark, data_dir), MODELLING_COLUMNS, [0.01, 0.25, 0.5, 0.75, 0.99])


def rating_regime_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match: rows rated by rankPoints, rows rated by kill and win points,
    rows with no rating, and whether the match mixes the two regimes."""
    return quality.rating_regimes(players(spark, data_dir))
