"""Jobs over raw uploaded lines: typed ingest, quarantine, header and schema
checks, landing audits, and the key-based merge into the player table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators.merge import PlayerTable
from zonecast.plans.common import output_folder, players, stat_lines, written
from zonecast.sources.lines import (
    classify_lines,
    header_mismatches,
    incoming_player_lines,
    infer_column_types,
    parse_training_lines,
)


def ingest_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded lines under the declared schema and write the typed table.

    Fields bind by position whatever a shard's header says; bad numbers
    become null. The result is read back from the written folder.
    """
    typed = parse_training_lines(stat_lines(spark, data_dir))
    return written(typed, output_folder(spark, "player_lines"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that do not parse cleanly, with the first reason that applies.

    Clean and quarantined lines are written to separate folders from one
    classified, persisted pass.
    """
    classified = classify_lines(stat_lines(spark, data_dir)).persist()
    root = output_folder(spark, "line_quarantine")
    written(classified.where(F.col("reason").isNull()).select("shard", "line_no", "line"), f"{root}/clean")
    bad = written(classified.where(F.col("reason").isNotNull()).select("shard", "line_no", "reason", "line"), f"{root}/quarantine")
    classified.unpersist()
    return bad


def header_mismatch_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards whose header does not name the 29 declared columns in order, with the
    first differing position and the declared names found elsewhere. Swapped
    headers mean positional binding mislabels those columns."""
    return header_mismatches(stat_lines(spark, data_dir))


def infer_shard_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest type (int, bigint, double, string) accepting every non-empty
    field of each header name across all shards, as a schema-inferring CSV
    read would decide; shows which columns carry text in numeric fields."""
    return infer_column_types(stat_lines(spark, data_dir))


def duplicate_upload_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards that landed more than once, with first and last landing starts."""
    lines = stat_lines(spark, data_dir)
    uploads = lines.groupBy("shard", "upload_id").agg(F.min("received_at").alias("start"))
    landings = (
        uploads.groupBy("shard")
        .agg(
            F.count(F.lit(1)).alias("uploads"),
            F.min("start").alias("first_start"),
            F.max("start").alias("last_start"),
        )
        .where(F.col("uploads") >= 2)
    )
    line_counts = lines.select("shard", "line_no").distinct().groupBy("shard").agg(F.count(F.lit(1)).alias("lines"))
    return landings.join(line_counts, "shard").select("shard", "uploads", "first_start", "last_start", "lines")


def late_line_report(spark: SparkSession, data_dir: str, allowance_seconds: int = 3600) -> DataFrame:
    """Per shard: lines arriving more than the allowance after their upload began.

    Upload starts are a partial aggregate joined back on upload_id (adaptive
    execution splits a hot upload), rather than a window that would put a
    whole upload in one task.
    """
    lines = stat_lines(spark, data_dir)
    starts = lines.groupBy("upload_id").agg(F.min("received_at").alias("start"))
    delay_us = F.unix_micros("received_at") - F.unix_micros("start")
    late = (
        lines.join(starts, "upload_id")
        .withColumn("delay_us", delay_us)
        .where(F.col("delay_us") > allowance_seconds * 1_000_000)
    )
    per_line = late.groupBy("shard", "upload_id", "line_no").agg(F.max("delay_us").alias("delay_us"))
    return per_line.groupBy("shard").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def upsert_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge re-sent and new player lines into a copy of the player table.

    The returned table is read back after the merge.
    """
    table = PlayerTable.create(spark, output_folder(spark, "player_table"), players(spark, data_dir))
    table.merge(incoming_player_lines(stat_lines(spark, data_dir)))
    return table.read_training_columns()
