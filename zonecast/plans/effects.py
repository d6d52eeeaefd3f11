"""What a fitted model says about single features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators import models as M
from zonecast.operators.explore import long_values
from zonecast.operators.running import running_totals
from zonecast.plans import ridge, trees
from zonecast.plans.common import output_folder, written
from zonecast.schema import FEATURES, PREDICTION


def spread_values(rows: DataFrame, features: list[str], steps: int, folder: str) -> DataFrame:
    """(feature, value): each feature's exact quantiles k/steps for k = 0 to ``steps``.

    A quantile is the smallest value with at least that share of the rows at or
    below it; equal ones are listed once.
    """
    counts = long_values(rows, features).groupBy("feature", F.col("x").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    totals = running_totals(counts, ["feature"], ["value"], "n", folder)
    reached = lambda count: F.expr(f"{steps} * ({count}) DIV total")
    return totals.where((F.col("before") == 0) | (reached("before + n") > reached("before"))).select("feature", "value")


def mean_effects(models: dict[str, PipelineModel], rows: DataFrame, values: list[tuple[str, float]], features: list[str]) -> DataFrame:
    """Mean prediction of every model with one feature set to one value in all rows.

    Each row is scored once per listed value. Only sums leave a task, so the work
    grows with rows times values and the shuffle does not grow with the rows.
    """
    tried = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(float(v)).alias("value")) for f, v in values]))
    changed = rows.select(*features, tried.alias("tried")).select(
        "tried.*", *[F.when(F.col("tried.feature") == c, F.col("tried.value")).otherwise(F.col(c)).alias(c) for c in features]
    )
    for name, model in models.items():
        changed = M.predict(model, changed).withColumnRenamed(PREDICTION, f"by_{name}")
    means = changed.groupBy("feature", "value").agg(*[F.avg(f"by_{name}").alias(name) for name in models])
    each = F.array(*[F.struct(F.lit(name).alias("model"), "feature", "value", F.col(name).alias("mean_prediction")) for name in models])
    return means.select(F.inline(each))


def feature_effect_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ridge and tuned-tree predictions move when one feature changes.

    Every feature takes its deciles over the held-out rows, while all others stay as
    they are. A rising curve means that more of the feature brings a better finish.
    """
    folder = output_folder(spark, "effects")
    rows = written(ridge.test_rows(spark, data_dir).select(*FEATURES), f"{folder}/rows")
    # At most eleven values for each of the features.
    values = [tuple(r) for r in spread_values(rows, FEATURES, 10, f"{folder}/values").collect()]
    if not values:
        return spark.createDataFrame([], "model string, feature string, value double, mean_prediction double")
    models = {"ridge": ridge.ridge_model(spark, data_dir), "tree": trees.tree_search(spark, data_dir).model}
    return mean_effects(models, rows, values, FEATURES)
