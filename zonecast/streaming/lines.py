"""Structured Streaming jobs over arriving upload lines.

Lines land as Parquet files in a folder; a file-source stream picks them up
in arrival order. Every job keeps its progress in a checkpoint folder, so a
stopped job restarted with the same checkpoint resumes where it left off,
without losing or repeating lines.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.columns import is_present
from zonecast.operators import models as M
from zonecast.operators.merge import PlayerTable
from zonecast.schema import FEATURES
from zonecast.sources.lines import drop_carriage_return, incoming_player_lines, parse_declared

LINE_SCHEMA = "upload_id bigint, shard string, line_no bigint, received_at timestamp, line string"

KEY_PARTS = 64


def line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of landed line files, oldest first, a few files per micro-batch."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _data_lines(stream: DataFrame) -> DataFrame:
    """Data lines with one trailing carriage return dropped and empty lines skipped."""
    return (
        stream.where(F.col("line_no") >= 1)
        .withColumn("line", drop_carriage_return(F.col("line")))
        .where(F.col("line") != F.lit(""))
    )


def _run(writer, checkpoint: str) -> StreamingQuery:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _known_keys(batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Keys that earlier batches wrote for the shards of this one.

    Keys lie in parts by shard. Only the parts of this batch's shards are opened, and
    there the file statistics leave out other shards, however long the stream has run.
    """
    found = batch.select("shard", F.pmod(F.xxhash64("shard"), F.lit(KEY_PARTS)).alias("part")).distinct().collect()
    if not found:
        return batch.select("shard", "line_no")
    shards, parts = [r["shard"] for r in found], {r["part"] for r in found}
    keys = batch.sparkSession.read.option("basePath", folder).parquet(*[f"{folder}/part={p}" for p in sorted(parts)])
    return keys.where(F.col("shard").isin(shards) & (F.col("batch") < batch_id)).select("shard", "line_no")


def _append_new_lines(stream: DataFrame, output: str, checkpoint: str, build) -> StreamingQuery:
    """Write ``build(new lines)`` for the lines first seen in each micro-batch.

    A batch is reduced to one row per line with its earliest arrival. Copies carry
    the same text, so the text is part of the key and Spark can aggregate by hash.
    Lines that earlier batches wrote are left out by their keys, so no text is kept
    as streaming state. Each batch overwrites its own folders, so a replayed batch
    replaces its earlier attempt.
    """
    folder = f"{output.rstrip('/')}-keys"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("shard", "line_no", "line").agg(F.min("received_at").alias("received_at")).persist()
        fresh = new.join(_known_keys(new, folder, batch_id), ["shard", "line_no"], "left_anti") if batch_id else new
        build(fresh).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        keys = fresh.select("shard", "line_no", F.pmod(F.xxhash64("shard"), F.lit(KEY_PARTS)).cast("int").alias("part"))
        if not batch_id:  # every part exists from the start, with an empty key
            keys = keys.unionByName(batch.sparkSession.range(KEY_PARTS).selectExpr("CAST(NULL AS string) AS shard", "CAST(NULL AS bigint) AS line_no", "CAST(id AS int) AS part"))
        keys = keys.withColumn("batch", F.lit(batch_id)).repartition("part").sortWithinPartitions("part", "shard")
        keys.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "batch").parquet(folder)
        new.unpersist()

    return _run(_data_lines(stream).writeStream.foreachBatch(write_batch), checkpoint)


def ingest_lines(stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Typed lines appended to a folder, each (shard, line_no) once with its
    earliest arrival, however late or often its copies arrive."""

    def build(new: DataFrame) -> DataFrame:
        return parse_declared(new, keep=["shard", "line_no", "received_at"])

    return _append_new_lines(stream, output, checkpoint, build)


def score_lines(stream: DataFrame, model: PipelineModel, output: str, checkpoint: str) -> StreamingQuery:
    """Score each arriving line once with a fitted pipeline; rows lacking a
    feature (null or NaN) are not scored."""

    def build(new: DataFrame) -> DataFrame:
        typed = parse_declared(new, keep=["shard", "line_no"])
        complete = F.lit(True)
        for c in FEATURES:
            complete = complete & is_present(c)
        return M.predict(model, typed.where(complete), keep=["shard", "line_no", "Id"])

    return _append_new_lines(stream, output, checkpoint, build)


def arrival_window_counts(stream: DataFrame, partials: str, checkpoint: str, lateness: str = "48 hours") -> StreamingQuery:
    """Hourly arrival counts as a watermarked, windowed streaming aggregate.

    State is kept per (hour, shard, line_no, upload_id) until the watermark
    passes the hour plus the lateness allowance. Each micro-batch's updated
    counts go to their own folder (overwritten on replay, so idempotent);
    :func:`read_arrival_windows` folds them into the final per-hour table.
    """
    counts = (
        stream.withWatermark("received_at", lateness)
        .groupBy(F.window("received_at", "1 hour"), "shard", "line_no", "upload_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("window.start").alias("window_start"), "shard", "line_no", "upload_id", "n")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{partials}/batch={batch_id}")

    return _run(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def read_arrival_windows(spark: SparkSession, partials: str) -> DataFrame:
    """Final per-hour rows, distinct lines and uploads from the batch outputs.

    A key's counts are cumulative, so its latest batch holds its total.
    """
    parts = spark.read.parquet(partials)
    latest = parts.groupBy("window_start", "shard", "line_no", "upload_id").agg(F.max_by("n", "batch").alias("n"))
    return latest.groupBy("window_start").agg(
        F.sum("n").alias("rows"),
        F.countDistinct("shard", "line_no").alias("distinct_lines"),
        F.countDistinct("upload_id").alias("uploads"),
    )


def upsert_lines(stream: DataFrame, table: PlayerTable, checkpoint: str) -> StreamingQuery:
    """Merge each micro-batch of well-formed player lines into the table.

    The merge keeps the highest arrival version per player, so a replayed or
    reordered batch leaves the table unchanged.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(incoming_player_lines(batch))

    return _run(stream.writeStream.foreachBatch(merge_batch), checkpoint)
