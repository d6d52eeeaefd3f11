"""Mixing sources to target weights with hash-threshold histograms.

Every document has a fixed pseudo-random hash. A source's budget is the set of
documents whose hash lies below a threshold. The threshold is found digit by
digit: a histogram sums the words per source and hash digit, the digit where the
budget runs out is the boundary, and only that bucket is refined further. No
documents are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
DIGIT_BITS = 12
DIGITS = 5


def source_targets(totals: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add each source's target to its total size (columns source, source_size).

    Sources take the weights in code-point order of their names, null last, over
    and over. A target is ``min(most * source_size, weight * level)`` with one
    level for all, chosen so that the targets sum to the sum of all sizes: this is
    where repeated resharing of the excess ends.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = totals.withColumn("weight", F.get(cycle, (F.row_number().over(in_order) - 1) % len(weights)))
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = F.sum("source_size").over(Window.partitionBy())
    capped = F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0.0))
    level = (everything - capped) / F.sum("weight").over(rest)
    fits = level * F.col("weight") <= F.col("source_size") * most
    levels = weighted.select("source", "source_size", "weight", F.row_number().over(by_room).alias("rank"), F.when(fits, level).alias("level"))
    first = F.min_by("level", F.when(F.col("level").isNotNull(), F.col("rank"))).over(Window.partitionBy())
    return levels.select("source", "source_size", F.least(F.col("source_size") * most, F.col("weight") * first).alias("target"))


def _boundary(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole repeats, the hash at which the rest of the budget runs
    out, and whether the documents with just that hash are taken."""
    repeats = F.floor(F.col("target") / F.col("source_size"))
    state = targets.where("source_size > 0").select(
        F.col("source").alias("of"), "source_size", "target", repeats.alias("repeats"),
        (F.col("target") - repeats * F.col("source_size")).alias("gap"), F.lit(0).cast("long").alias("prefix"),
    )
    for digit in range(1, DIGITS + 1):
        low = (DIGITS - digit) * DIGIT_BITS
        inside = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("position", low + DIGIT_BITS) == F.col("prefix"))
        keys = ["of", "source_size", "target", "repeats", "gap"]
        histogram = (
            sizes.where("size > 0").join(state, inside)
            .groupBy(*keys, F.shiftright("position", low).alias("prefix"))
            .agg(F.sum("size").alias("words"))
        )
        upward = Window.partitionBy("of").orderBy("prefix")
        running = histogram.withColumn("upto", F.sum("words").over(upward))
        crossed = running.where("upto > gap").groupBy(*keys).agg(F.min(F.struct("prefix", "upto", "words")).alias("at"))
        left = F.col("gap") - (F.col("at.upto") - F.col("at.words"))
        state = crossed.select(
            "of", "source_size", "target", "repeats", left.alias("gap"), F.col("at.prefix").alias("prefix"), F.col("at.words").alias("words")
        )
    return state.select("of", "repeats", F.col("prefix").alias("threshold"), (2 * F.col("gap") >= F.col("words")).alias("inclusive"))


def _position(doc_id: str = "doc_id", text: str = "text") -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - DIGITS * DIGIT_BITS)


def _mixture(docs: DataFrame, weights: Sequence[float], most: int) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and positions, and the budget of each source."""
    spark = docs.sparkSession
    folder = run_folder(spark, "mix")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs.select("doc_id", "source", size.alias("size"), _position().alias("position")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    plan = targets.join(_boundary(sizes, targets), F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "repeats", "threshold", "inclusive"
    )
    plan.write.parquet(f"{folder}/budgets")
    return sizes, spark.read.parquet(f"{folder}/budgets")


def _copies(position: Column) -> Column:
    below = (position < F.col("threshold")) | ((position == F.col("threshold")) & F.col("inclusive"))
    return F.coalesce(F.col("repeats") + below.cast("long"), F.lit(0))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """Choose how often the mix takes each document.

    Returns one row per input row: doc_id, size (words), source_size, target (of
    the source) and copies, how often the whole document is taken (0 to
    ``most``). A source's words come within half a document of its target. The
    choice depends only on doc_id and text, so reruns agree and repeated rows are
    taken alike. A null text has no words, and documents of a source without
    words are not taken.
    """
    sizes, budgets = _mixture(docs, weights, most)
    return sizes.join(budgets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", _copies(F.col("position")).alias("copies")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it.

    The texts are not shuffled: only the budgets of the sources join them.
    """
    _, budgets = _mixture(docs, weights, most)
    numbered = budgets.withColumn("number", F.explode(F.array(*[F.lit(i + 1) for i in range(most)]))).alias("budget")
    taken = F.col("document.source").eqNullSafe(F.col("budget.of")) & (_copies(_position("document.doc_id", "document.text")) >= F.col("budget.number"))
    return docs.alias("document").join(numbered, taken).select("document.*")
