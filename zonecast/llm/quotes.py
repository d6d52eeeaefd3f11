"""Conversations from messages that quote each other.

Replies carry the text that they answer behind quote marks (``> ``, ``> > ``).
All that a message quotes at one level is hashed after normalisation and looked up
among the whole texts of earlier messages; single lines only count where no whole
text is equal. The shallowest quote names the parent; if it is unknown, deeper
levels name the nearest known ancestor. All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.session import run_folder

MARKS = r"^((?:[ \t]*>)+)"
ATTRIBUTION = r"(?i)\b(wrote|writes):\s*\z"


def _lines(text: Column) -> Column:
    """Each line's quote level and content."""
    marks = lambda line: F.regexp_extract(line, MARKS, 1)
    level = lambda line: F.length(marks(line)) - F.length(F.replace(marks(line), F.lit(">")))
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), r"\r?\n"),
        lambda line: F.struct(level(line).alias("level"), F.regexp_replace(line, MARKS + "[ \t]?", "").alias("content")),
    )


def _said(lines: Column) -> Column:
    """The lines of all levels without those that only announce a deeper quote."""
    announces = lambda line, i: line.content.rlike(ATTRIBUTION) & (F.get(lines, i + 1).level > line.level)
    return F.filter(lines, lambda line, i: ~F.coalesce(announces(line, i), F.lit(False)))


def _own_lines(lines: Column) -> Column:
    return F.filter(_said(lines), lambda line: line.level == 0)


def _passages(messages: DataFrame) -> DataFrame:
    """One row per line with words and one per level with all its lines: size and
    hash within the scope, and whether the message wrote or quotes it."""
    said = F.col("said")
    single = F.transform(said, lambda line: F.struct(line.level.alias("level"), F.lit(False).alias("whole"), line.content.alias("content")))
    joined = lambda level: F.array_join(F.transform(F.filter(said, lambda line: line.level == level), lambda line: line.content), " ")
    levels = F.array_distinct(F.transform(said, lambda line: line.level))
    whole = F.transform(levels, lambda level: F.struct(level.alias("level"), F.lit(True).alias("whole"), joined(level).alias("content")))
    rows = messages.where("message_id IS NOT NULL AND sent IS NOT NULL").select("message_id", "sent", "scope", _said(F.col("lines")).alias("said"))
    rows = rows.select("message_id", "sent", "scope", F.explode(F.concat(single, whole)).alias("part")).select("message_id", "sent", "scope", "part.*")
    rows = rows.withColumn("content", F.trim(F.regexp_replace(F.lower("content"), r"\s+", " "))).where("content != ''")
    return rows.select(
        F.xxhash64("scope", "whole", "content").alias("passage"), F.length("content").alias("size"),
        "sent", (F.col("level") == 0).alias("wrote"), "message_id", "level", "whole",
    ).distinct()


def _owners(passages: DataFrame, folder: str) -> DataFrame:
    """The latest earlier message that wrote each quoted passage, and how many did.

    The passages are sorted into ranges. Each range is searched apart and then told
    what earlier ranges hold of its passages, so a frequent one never fills a task.
    """
    order = ["sent", "wrote", "message_id"]
    passages.repartitionByRange("passage", "size", *order).withColumn("range", F.spark_partition_id()).write.parquet(folder)
    rows = passages.sparkSession.read.parquet(folder)
    last, count = F.max(F.when(F.col("wrote"), F.struct("sent", "message_id"))), F.count(F.when(F.col("wrote"), 1))
    inside = Window.partitionBy("passage", "size", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("passage", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("passage", "size", "range").agg(last.alias("last"), count.alias("count"))
    ranges = ranges.select("passage", "size", "range", F.max("last").over(before).alias("old"), F.sum("count").over(before).alias("more"))
    found = rows.withColumn("last", last.over(inside)).withColumn("count", count.over(inside)).where("NOT wrote")
    found = found.join(ranges.where("old IS NOT NULL"), ["passage", "size", "range"], "left")
    writers = F.col("count") + F.coalesce("more", F.lit(0))
    return found.select("message_id", "level", "whole", "size", F.coalesce("last", "old").alias("owner"), writers.alias("writers")).where("owner IS NOT NULL")


def _parents(messages: DataFrame, folder: str) -> DataFrame:
    """The message that each reply answers: message_id and parent_id.

    Among single lines, the one that the fewest messages wrote decides.
    """
    shared = _owners(_passages(messages), folder).groupBy("message_id", "level", "whole", "owner").agg(
        F.sum("size").alias("size"), F.min("writers").alias("writers")
    )
    best = F.max_by("owner.message_id", F.struct(-F.col("level"), "whole", -F.col("writers"), "size", "owner"))
    return shared.groupBy("message_id").agg(best.alias("parent_id"))


def _roots(parents: DataFrame, folder: str) -> DataFrame:
    """Follow the parents to the top, doubling the distance in each round.

    Only messages whose top so far is itself a reply go into the next join.
    """
    spark = parents.sparkSession
    tops, step = parents.select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth")), 0
    replies = parents.select(F.col("message_id").alias("top"), F.lit(True).alias("open"))
    tops = tops.join(replies, "top", "left").withColumn("open", F.col("open").isNotNull())
    while True:
        tops.write.parquet(f"{folder}/{step}")
        tops, step = spark.read.parquet(f"{folder}/{step}"), step + 1
        moving = tops.where("open")
        if moving.isEmpty():
            return tops.drop("open")
        above = tops.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), F.col("open").alias("on"))
        moved = moving.join(above, "top").select("next", "message_id", (F.col("depth") + F.col("more")).alias("depth"), "on")
        tops = tops.where("NOT open").unionByName(moved.toDF("top", "message_id", "depth", "open"))


def reply_conversations(messages: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Link replies to the messages they quote and strip the quotes.

    ``messages`` has message_id, sent (any type that orders messages in time) and
    text; quotes only refer to messages with equal ``scope`` columns, such as a
    mailbox. Returns one row per message: conversation_id (the first message),
    depth (0 for the first message), sent, message_id, parent_id (null if it
    answers none), quote_levels and reply (the text without quotes). Ordered by
    depth or sent, every message follows the one it answers.

    A passage that several messages wrote belongs to the latest before the reply.
    Lines that start with a quote mark always count as quotes. A message without
    ``sent`` is linked to none, a null text is empty, and repeated rows are returned
    repeatedly.
    """
    folder = run_folder(messages.sparkSession, "quotes")
    place = F.struct(*[F.col(c) for c in scope]) if scope else F.lit(0)
    rows = messages.select("message_id", "sent", place.alias("scope"), _lines(F.col("text")).alias("lines"))
    _parents(rows, f"{folder}/passages").write.parquet(f"{folder}/parents")
    parents = messages.sparkSession.read.parquet(f"{folder}/parents")
    found = parents.join(_roots(parents, f"{folder}/roots"), "message_id")
    reply = F.array_join(F.transform(_own_lines(F.col("lines")), lambda line: line.content), "\n")
    levels = F.array_max(F.transform("lines", lambda line: line.level))
    own = rows.select("sent", "message_id", levels.alias("quote_levels"), F.regexp_replace(reply, r"\A\n+|\s+\z", "").alias("reply"))
    return own.join(found, "message_id", "left").select(
        F.coalesce("top", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "sent", "message_id", "parent_id", "quote_levels", "reply",
    )
