"""Fitting, tuning and explaining the three regressors.

Ridge, tree and forest fits use Spark MLlib pipelines (assembler + regressor),
so a fitted model accepts raw tables and can be saved and reloaded.

Cross-validating ridge over a penalty grid does not refit through MLlib:
ridge needs only the Gram matrix of ``[1, x, y]``, so one aggregation pass
grouped by fold yields every fold's sufficient statistics; each (penalty,
fold) fit and its held-out error are then exact 18x18 algebra on the driver.
That is one scan of the data for the whole grid instead of two per point and
fold, which is what matters at scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators.evaluate import regression_metrics
from zonecast.operators.prepare import assembler
from zonecast.schema import FEATURES, LABEL, PREDICTION, SEED

# Rows remember their tree nodes from pass to pass. These are kept with the rows and can be
# told anew, so they are not written to the shared folder as well.
NO_CHECKPOINTS = -1


# ---------------------------------------------------------------- pipelines


def ridge_pipeline(
    reg_param: float = 0.15,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    solver: str = "normal",
    max_iter: int = 100,
    tol: float = 1e-6,
) -> Pipeline:
    """Assembler + ridge regression with an unpenalised intercept.

    Spark standardises features and label internally, so the fitted weights
    minimise (1/2n)·Σ(y − b − w·x)² + (regParam / (2·s_y))·Σ(w_j·s_j)².
    """
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        predictionCol=PREDICTION,
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        solver=solver,
        maxIter=max_iter,
        tol=tol,
    )
    return Pipeline(stages=[assembler(list(features), handle_invalid="keep"), lr])


def tree_pipeline(
    max_depth: int = 15,
    max_bins: int = 100,
    seed: int = SEED,
    features: Sequence[str] = FEATURES,
    max_memory_mb: int = 256,
) -> Pipeline:
    """Assembler + a variance-reducing regression tree.

    ``max_memory_mb`` bounds the split statistics gathered per pass over the
    data; deep trees need fewer passes with a larger bound. The statistics
    grow with nodes x features x bins, not with the number of rows.
    """
    tree = DecisionTreeRegressor(
        featuresCol="features",
        labelCol=LABEL,
        predictionCol=PREDICTION,
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=1,
        minInfoGain=0.0,
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=NO_CHECKPOINTS,
        maxMemoryInMB=max_memory_mb,
    )
    return Pipeline(stages=[assembler(list(features), handle_invalid="keep"), tree])


def forest_pipeline(
    num_trees: int = 24, max_depth: int = 10, max_bins: int = 100, seed: int = SEED, features: Sequence[str] = FEATURES
) -> Pipeline:
    """Assembler + a bagged forest: bootstrap rows, a third of features per split."""
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol=LABEL,
        predictionCol=PREDICTION,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="onethird",
        bootstrap=True,
        subsamplingRate=1.0,
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=NO_CHECKPOINTS,
    )
    return Pipeline(stages=[assembler(list(features), handle_invalid="keep"), forest])


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Append the model's prediction; the assembled vector is dropped."""
    out = model.transform(df).drop("features")
    return out.select(*keep, PREDICTION) if keep is not None else out


# ---------------------------------------------------------------- grid search


@dataclass
class GridPoint:
    value: float
    fold_rmse: list[float]

    @property
    def mean_rmse(self) -> float:
        return float(np.mean(self.fold_rmse))


def best_point(points: list[GridPoint]) -> GridPoint:
    """Lowest mean fold RMSE; ties go to the smaller grid value."""
    return min(points, key=lambda p: (p.mean_rmse, p.value))


def cross_validate(
    train: DataFrame,
    make_pipeline: Callable[[float], Pipeline],
    values: Sequence[float],
    fold_col: str = "fold",
    num_folds: int = 3,
    parallelism: int = 1,
) -> list[GridPoint]:
    """Mean k-fold RMSE of each grid value, for any estimator.

    Folds come from a column, so they are fixed and reproducible. For fold k
    each candidate is fit outside fold k and scored on it. With
    ``parallelism`` > 1 several (fold, value) fits are submitted at once from
    driver threads, as CrossValidator's parallelism does; every fit is seeded,
    so results do not depend on it.
    """

    def run(task: tuple[int, float]) -> float:
        k, v = task
        model = make_pipeline(v).fit(train.where(F.col(fold_col) != k))
        held_out = train.where(F.col(fold_col) == k)
        return float(regression_metrics(predict(model, held_out)).first()["rmse"])

    tasks = [(k, v) for k in range(num_folds) for v in values]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = dict(zip(tasks, pool.map(run, tasks)))
    return [GridPoint(v, [results[(k, v)] for k in range(num_folds)]) for v in values]


def grid_table(spark: SparkSession, points: list[GridPoint], name: str, value_type: str) -> DataFrame:
    """Grid-search results as rows: value, mean_rmse, fold_rmse, best."""
    best = best_point(points)
    cast = int if value_type == "int" else float
    rows = [(cast(p.value), p.mean_rmse, [float(x) for x in p.fold_rmse], p is best) for p in points]
    return spark.createDataFrame(rows, f"{name} {value_type}, mean_rmse double, fold_rmse array<double>, best boolean")


# ---------------------------------------------------------------- ridge from sufficient statistics


def column_means(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> np.ndarray:
    """Means of the features and the label in one aggregation."""
    row = df.agg(*[F.avg(F.col(c).cast("double")) for c in [*features, label]]).first()
    return np.array([float(v) if v is not None else 0.0 for v in row])


def gram_by_group(
    df: DataFrame,
    group: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    shift: np.ndarray | None = None,
) -> dict:
    """Per-group Gram matrices of z = [1, x_1 - s_1, .., x_p - s_p, y - s_y] in one pass.

    Returns {group value: (p+2)x(p+2) numpy array}, for groups as few as folds or
    game modes. Every task multiplies its rows batch by batch and hands on one matrix
    per group; Spark adds these up element by element. Shifting the columns by their
    means first keeps the sums free of cancellation, however many rows are summed;
    ridge weights do not depend on the shift.
    """
    names = [*features, label]
    shift = np.zeros(len(names)) if shift is None else np.asarray(shift, float)
    size = len(names) + 1

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            values = [batch.column(i + 1).to_numpy(zero_copy_only=False) - shift[i] for i in range(len(names))]
            rows = np.column_stack([np.ones(batch.num_rows), *values])
            coded = batch.column(0).dictionary_encode()
            for i, value in enumerate(coded.dictionary.to_pylist()):
                part = rows[coded.indices.to_numpy(zero_copy_only=False) == i]
                sums[value] = sums.get(value, 0.0) + part.T @ part
        for value, matrix in sums.items():
            cells = pa.array(matrix.ravel())
            yield pa.RecordBatch.from_arrays([pa.array([value] * len(cells), kind), pa.array(range(len(cells)), pa.int32()), cells], ["value", "cell", "total"])

    kind = {"int": pa.int32(), "bigint": pa.int64()}.get(dict(df.dtypes)[group], pa.string())
    rows = df.where(F.col(group).isNotNull()).select(group, *[F.col(c).cast("double").alias(c) for c in names])
    found = rows.mapInArrow(multiply, f"value {dict(df.dtypes)[group]}, cell int, total double")
    grams: dict = {}
    for row in found.groupBy("value", "cell").agg(F.sum("total").alias("total")).collect():
        grams.setdefault(row["value"], np.zeros(size * size))[row["cell"]] = row["total"]
    return {value: gram.reshape(size, size) for value, gram in grams.items()}


def without_feature(gram: np.ndarray, removed: str | None, features: Sequence[str] = FEATURES) -> np.ndarray:
    """A Gram matrix of [1, x, y] as if ``removed`` had never been a feature."""
    left = [i for i in range(len(gram)) if removed is None or i != 1 + list(features).index(removed)]
    return gram[np.ix_(left, left)]


def ridge_from_gram(gram: np.ndarray, reg_param: float) -> tuple[float, np.ndarray]:
    """Ridge intercept and raw-unit weights from a Gram matrix of [1, x, y].

    Solves (R + (regParam / s_y)·I)·b = r in correlation units (R the feature
    correlation matrix, r the feature-label correlations, s population
    standard deviations), then weight_j = b_j·s_y / s_j and
    intercept = mean(y) − Σ weight_j·mean(x_j). Constant features get 0.
    """
    n = gram[0, 0]
    means = gram[0, 1:] / n
    cov = gram[1:, 1:] / n - np.outer(means, means)
    p = cov.shape[0] - 1
    var = np.clip(np.diag(cov), 0.0, None)
    std = np.sqrt(var)
    # A column whose spread is at rounding level of its values is constant.
    scale = np.maximum(1.0, np.sqrt(np.diag(gram[1:, 1:]) / n))
    active = np.where(std[:p] > 1e-9 * scale[:p])[0]
    weights = np.zeros(p)
    s_y = std[p]
    if s_y > 0 and len(active):
        s_a = std[active]
        corr = cov[np.ix_(active, active)] / np.outer(s_a, s_a)
        r = cov[active, p] / (s_a * s_y)
        b = np.linalg.solve(corr + (reg_param / s_y) * np.eye(len(active)), r)
        weights[active] = b * s_y / s_a
    intercept = means[p] - float(np.dot(weights, means[:p]))
    return float(intercept), weights


def sse_from_gram(gram: np.ndarray, intercept: float, weights: np.ndarray) -> float:
    """Σ(y − b − w·x)² over the rows summarised by a Gram matrix of [1, x, y]."""
    v = np.concatenate([[-intercept], -weights, [1.0]])
    return float(max(v @ gram @ v, 0.0))


def ridge_grid_from_gram(grams: dict, reg_params: Sequence[float], num_folds: int = 3) -> list[GridPoint]:
    """k-fold ridge cross-validation computed entirely from per-fold Grams.

    All Grams must share one shift; fits and held-out errors are then both
    computed in the shifted coordinates, where they are unchanged.
    """
    total = sum(grams.values())
    points = []
    for lam in reg_params:
        rmses = []
        for k in range(num_folds):
            held = grams.get(k)
            if held is None or held[0, 0] == 0:
                rmses.append(float("nan"))
                continue
            intercept, weights = ridge_from_gram(total - held, lam)
            rmses.append(float(np.sqrt(sse_from_gram(held, intercept, weights) / held[0, 0])))
        points.append(GridPoint(float(lam), rmses))
    return points


# ---------------------------------------------------------------- explanation


def linear_terms(model: PipelineModel, features: Sequence[str] = FEATURES) -> tuple[float, list[tuple[int, str, float]]]:
    """Intercept and (position, name, weight) of a fitted ridge pipeline.

    Names come from the assembler's input order, positions count from 1.
    """
    lr = model.stages[-1]
    names = model.stages[0].getInputCols() if hasattr(model.stages[0], "getInputCols") else list(features)
    weights = lr.coefficients.toArray()
    return float(lr.intercept), [(i + 1, names[i], float(w)) for i, w in enumerate(weights)]


def ranked_terms(model: PipelineModel) -> list[tuple[int, str, int, float]]:
    """(rank, term, position, weight): intercept first, then |weight| descending."""
    intercept, terms = linear_terms(model)
    ordered = sorted(terms, key=lambda t: (-abs(t[2]), t[0]))
    rows = [(0, "intercept", 0, intercept)]
    rows += [(r + 1, name, pos, w) for r, (pos, name, w) in enumerate(ordered)]
    return rows


def coefficient_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    return spark.createDataFrame(ranked_terms(model), "rank int, term string, position int, weight double")


def linear_equation(model: PipelineModel) -> tuple[str, int]:
    """'y = B + (W * name) - (W * name) ...' in rank order, full precision.

    A zero weight prints with a minus sign. The right-hand side is a valid
    Spark SQL expression over the feature columns.
    """
    rows = ranked_terms(model)
    text = f"y = {rows[0][3]!r}"
    for _, name, _, w in rows[1:]:
        sign = "+" if w > 0 else "-"
        text += f" {sign} ({abs(w)!r} * {name})"
    return text, len(rows)


def equation_expression(equation: str) -> str:
    """The right-hand side of a rendered equation, for ``F.expr``."""
    return equation.split("=", 1)[1].strip()


def importance_rows(model: PipelineModel, name: str, features: Sequence[str] = FEATURES) -> list[tuple]:
    """(model, rank, feature, importance) for a fitted tree or forest pipeline."""
    values = model.stages[-1].featureImportances.toArray()
    order = sorted(range(len(features)), key=lambda i: (-values[i], i))
    return [(name, r + 1, features[i], float(values[i])) for r, i in enumerate(order)]
