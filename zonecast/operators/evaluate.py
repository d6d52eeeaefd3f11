"""Model evaluation as tables: metrics, residuals, error bands and comparisons.

All metrics of a table come from one aggregation pass. Per-row operators that
need a table-level figure (the RMSE) join it as a one-row broadcast, keeping
full precision instead of formatting it into SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.schema import LABEL, PREDICTION


def metric_columns(label: str = LABEL, prediction: str = PREDICTION) -> list[Column]:
    """rows, rmse and r2 over the labelled predictions of a table.

    r2 = 1 - SSE / SST with SST about the mean label of the same rows; it can
    be negative and is null when the labels are constant.
    """
    err = F.col(label) - F.col(prediction)
    n = F.count(label)
    sse = F.sum(err * err)
    sst = F.var_pop(label) * n
    return [
        n.alias("rows"),
        F.sqrt(sse / n).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - sse / sst).alias("r2"),
    ]


def regression_metrics(df: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """One row: rows, rmse, r2."""
    return df.agg(*metric_columns(label, prediction))


def error_band(scaled: Column, residual: Column, edges: tuple[float, float] = (1.0, 2.0)) -> Column:
    """1 within the first edge, 2 within the second, else 3 (edges inclusive).

    A null or NaN scaled residual falls in band 3, except that an exact
    prediction is always band 1 (this also covers a zero RMSE).
    """
    size = F.abs(scaled)
    return (
        F.when(residual == 0, F.lit(1))
        .when(F.isnan(scaled) | scaled.isNull(), F.lit(3))
        .when(size <= edges[0], F.lit(1))
        .when(size <= edges[1], F.lit(2))
        .otherwise(F.lit(3))
    )


def residuals(df: DataFrame, rmse: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """Add residual, scaled_residual (residual / rmse, null for zero rmse) and band.

    ``rmse`` is a one-row DataFrame with an ``rmse`` column; it is broadcast,
    which is safe because its size is one row by construction.
    """
    residual = F.col(label) - F.col(prediction)
    scaled = F.when(F.col("_rmse") != 0, F.col("residual") / F.col("_rmse"))
    return (
        df.crossJoin(F.broadcast(rmse.select(F.col("rmse").alias("_rmse"))))
        .withColumn("residual", residual)
        .withColumn("scaled_residual", scaled)
        .withColumn("band", error_band(F.col("scaled_residual"), F.col("residual")))
        .drop("_rmse")
    )


def band_counts(banded: DataFrame) -> DataFrame:
    """Rows per non-empty band."""
    return banded.groupBy("band").agg(F.count(F.lit(1)).alias("count"))


def band_coverage(counts: DataFrame) -> DataFrame:
    """Share and cumulative share per band.

    The window has no partition key, which is fine here: its input is the
    three-row band table, never row-level data.
    """
    whole = Window.partitionBy()
    running = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("count").over(whole)
    return counts.select(
        "band",
        "count",
        (F.col("count") / total).alias("share"),
        (F.sum("count").over(running) / total).alias("cumulative_share"),
    )


def compare_predictions(df: DataFrame, prediction_columns: dict[str, str], label: str = LABEL) -> DataFrame:
    """Metrics of several prediction columns over the same rows, ranked by rmse.

    The predictions are unpivoted and aggregated per model in one pass.
    """
    long = df.select(
        label,
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("model"), F.col(c).alias("_p")) for name, c in prediction_columns.items()])
        ).alias("m"),
    ).select("m.model", F.col("m._p").alias(PREDICTION), label)
    metrics = long.groupBy("model").agg(*metric_columns(label, PREDICTION)[1:])
    rank = F.row_number().over(Window.orderBy(F.col("rmse").asc_nulls_last(), "model")).cast("int")
    return metrics.select("model", "rmse", "r2", rank.alias("rank"))
