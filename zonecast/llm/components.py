"""Connected components of an undirected graph, by alternating star steps.

Every step is a pair of aggregations and joins over the links, so no component
is ever gathered in one place. The joins merge, as links that compress well look small
enough to broadcast when they are not. Each round is written to the shared work folder,
which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.session import run_folder


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least.hint("merge"), "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (two long columns) that isn't the smallest of
    its component to that smallest node: columns node and component.

    Nulls and self-links are ignored; without links the result is empty.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns[:2])
    current = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where((a != b) & a.isNotNull() & b.isNotNull())
    state, step = None, 0
    while True:
        path = f"{folder}/{step}"
        current.write.parquet(path)
        current = spark.read.parquet(path)
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if not seen[0] or seen == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state, step = seen, step + 1
        current = _small_star(_large_star(current))
