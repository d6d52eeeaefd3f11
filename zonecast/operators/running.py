"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, group: Sequence[str], order: Sequence[str], amount: str, folder: str) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the group's earlier rows, and ``total``.

    ``order`` must tell the rows of a group apart. The rows are sorted into ranges,
    summed up within each range and then told the sums of the ranges before, so no
    task holds a whole group. Rows with null group columns form a group as well.
    The sorted rows are written to ``folder``.
    """
    rows.repartitionByRange(*group, *order).withColumn("part", F.spark_partition_id()).write.parquet(folder)
    placed = rows.sparkSession.read.parquet(folder)

    earlier = (Window.unboundedPreceding, -1)
    whole, inside = Window.partitionBy(*group), Window.partitionBy(*group, "part").orderBy(*order)
    ranges = placed.groupBy(*group, "part").agg(F.sum(amount).alias("size")).select(
        *[F.col(c).alias(f"{c}_of_range") for c in group], F.col("part").alias("range"),
        F.coalesce(F.sum("size").over(whole.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("ahead"),
        F.sum("size").over(whole).alias("total"),
    )
    within = placed.withColumn("within", F.coalesce(F.sum(amount).over(inside.rowsBetween(*earlier)), F.lit(0)))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"{c}_of_range")) for c in group], F.col("part") == F.col("range"))
    return within.join(ranges, same).select(*rows.columns, (F.col("ahead") + F.col("within")).alias("before"), "total")
