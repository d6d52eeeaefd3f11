"""Exact best single split (a depth-one regression tree) over many features.

Every midpoint between consecutive distinct values of every feature is a
candidate. Rows are first reduced to (feature, distinct value) cells with
count, label sum and label sum of squares. Left-side totals are prefix sums
over the sorted cells, computed in two levels so that no task ever holds all
values of a feature: cells are cut into value blocks by approximate quantiles,
block totals give each block's offset, and a window runs only inside a block.

Label sums are exact decimals, so candidates that induce the same partition
of rows get bit-identical gains and tie-breaking is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.schema import FEATURES, LABEL

SUM_TYPE = "decimal(38,18)"


def _sse(n, s, ss):
    return ss - s * s / n


def best_single_split(
    spark: SparkSession,
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    blocks: int = 64,
) -> DataFrame:
    """One row: feature, threshold, gain, left/right rows and mean labels.

    Gain is parent SSE minus left and right SSE. Ties go to the earlier
    feature, then the smaller threshold. All-null row when no feature varies.
    """
    y = F.col(label).cast(SUM_TYPE)
    yy = (F.col(label) * F.col(label)).cast(SUM_TYPE)
    pairs = rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("f"), F.col(c).cast("double").alias("v")) for i, c in enumerate(features)])
        ).alias("p"),
        y.alias("y"),
        yy.alias("yy"),
    ).select("p.f", "p.v", "y", "yy")
    # The cells feed three later steps; materialise them once in the shared
    # checkpoint folder instead of re-reading and re-aggregating the rows.
    cells = (
        pairs.groupBy("f", "v")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy"), F.sum("yy").alias("syy"))
        .checkpoint(eager=True)
    )

    probs = [k / blocks for k in range(1, blocks)]
    bounds = cells.groupBy("f").agg(F.percentile_approx("v", probs, 100 * blocks).alias("b"))
    cells = cells.join(F.broadcast(bounds), "f").withColumn(
        "blk", F.size(F.filter("b", lambda x: x < F.col("v")))
    ).drop("b")

    per_block = cells.groupBy("f", "blk").agg(
        F.sum("n").alias("bn"), F.sum("sy").alias("bsy"), F.sum("syy").alias("bsyy"), F.min("v").alias("first_v")
    )
    before = Window.partitionBy("f").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("f")
    per_block = per_block.select(
        "f",
        "blk",
        F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("off_n"),
        F.coalesce(F.sum("bsy").over(before), F.lit(0).cast(SUM_TYPE)).alias("off_sy"),
        F.coalesce(F.sum("bsyy").over(before), F.lit(0).cast(SUM_TYPE)).alias("off_syy"),
        F.lead("first_v").over(Window.partitionBy("f").orderBy("blk")).alias("next_block_v"),
        F.sum("bn").over(whole).alias("tn"),
        F.sum("bsy").over(whole).alias("tsy"),
        F.sum("bsyy").over(whole).alias("tsyy"),
    )
    # Bounded by features x blocks rows, so broadcasting it is safe.
    cells = cells.join(F.broadcast(per_block), ["f", "blk"])
    inside = Window.partitionBy("f", "blk").orderBy("v")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = cells.select(
        "f",
        "v",
        F.coalesce(F.lead("v").over(inside), F.col("next_block_v")).alias("next_v"),
        (F.col("off_n") + F.sum("n").over(running)).alias("ln"),
        (F.col("off_sy") + F.sum("sy").over(running)).alias("lsy"),
        (F.col("off_syy") + F.sum("syy").over(running)).alias("lsyy"),
        "tn",
        "tsy",
        "tsyy",
    ).where(F.col("next_v").isNotNull())

    def d(c):
        return F.col(c).cast("double")

    ln, lsy, lsyy = d("ln"), d("lsy"), d("lsyy")
    tn, tsy, tsyy = d("tn"), d("tsy"), d("tsyy")
    rn, rsy, rsyy = tn - ln, tsy - lsy, tsyy - lsyy
    gain = _sse(tn, tsy, tsyy) - _sse(ln, lsy, lsyy) - _sse(rn, rsy, rsyy)
    names = F.array(*[F.lit(c) for c in features])
    scored = cand.select(
        "f",
        F.get(names, F.col("f")).alias("feature"),
        ((F.col("v") + F.col("next_v")) / 2).alias("threshold"),
        gain.alias("gain"),
        F.col("ln").cast("bigint").alias("left_rows"),
        (F.col("tn") - F.col("ln")).cast("bigint").alias("right_rows"),
        (lsy / ln).alias("left_mean"),
        (rsy / rn).alias("right_mean"),
    )
    best = scored.orderBy(F.col("gain").desc(), F.col("f").asc(), F.col("threshold").asc()).limit(1).drop("f")
    anchor = spark.range(1).select(F.lit(1).alias("_k"))
    return anchor.join(best.withColumn("_k", F.lit(1)), "_k", "left").drop("_k")
