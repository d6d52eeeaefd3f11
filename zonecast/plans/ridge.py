"""Ridge regression jobs: fit, explain, evaluate, tune and persist."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from zonecast.functions.columns import is_present, parse_double
from zonecast.operators import evaluate as ev
from zonecast.operators import models as M
from zonecast.operators.explore import match_ranks
from zonecast.operators.prepare import complete_row, modelling_rows, modelling_view, split_side, with_split
from zonecast.operators.quality import with_mode
from zonecast.plans.common import kept_training_rows, modes, output_folder, players, remembered, scoring_players, split_rows, written
from zonecast.schema import FEATURES, LABEL, MODELLING_VIEW, PREDICTION, TRAINING_FIELDS
from zonecast.sources.tables import drop_view, read_csv_typed, read_table, register_view

# Ridge penalty of the main fit, and the penalties searched by cross-validation.
REG_PARAM = 0.15
RIDGE_GRID = [0.0, 0.01, 0.15, 1.0]
MODE_MODELS = "mode string, training_rows long, test_rows long, shared_rmse double, own_rmse double"


def ridge_model(spark: SparkSession, data_dir: str, reg_param: float = REG_PARAM) -> PipelineModel:
    """The ridge pipeline fitted on every training row (remembered per application)."""

    def build():
        return M.ridge_pipeline(reg_param).fit(train_rows(spark, data_dir).select(*FEATURES, LABEL))

    return remembered(spark, data_dir, ("ridge", float(reg_param)), build)


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling rows on the test side of the Id-hash split."""
    return split_rows(spark, data_dir).where(F.col("side") == "test")


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling rows on the training side of the Id-hash split."""
    return split_rows(spark, data_dir).where(F.col("side") == "training")


def holdout_predictions(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Test rows scored with the ridge model, keeping the requested columns."""
    keep = keep or ["Id", *FEATURES, LABEL]
    return M.predict(ridge_model(spark, data_dir), test_rows(spark, data_dir), keep=keep)


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and named weights, largest absolute weight first."""
    return M.coefficient_table(spark, ridge_model(spark, data_dir))


def ridge_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with their 16 features, label and ridge prediction."""
    return holdout_predictions(spark, data_dir)


def ridge_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test row count, RMSE and R-squared of the ridge model."""
    return ev.regression_metrics(holdout_predictions(spark, data_dir, keep=[LABEL]))


def _banded(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    preds = holdout_predictions(spark, data_dir, keep=keep)
    rmse = ev.regression_metrics(holdout_predictions(spark, data_dir, keep=[LABEL])).select("rmse")
    return ev.residuals(preds, rmse)


def holdout_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out row: residual, residual in RMSE units, and error band."""
    banded = _banded(spark, data_dir, ["Id", LABEL])
    return banded.select("Id", LABEL, PREDICTION, "residual", "scaled_residual", "band")


def residual_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows within one RMSE, within two, and beyond."""
    return ev.band_counts(_banded(spark, data_dir, [LABEL]))


def band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and cumulative share of held-out rows per error band."""
    return ev.band_coverage(residual_band_counts(spark, data_dir))


def ridge_equation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fit as 'y = B + (W * name) ...', which also scores a table via F.expr."""
    text, terms = M.linear_equation(ridge_model(spark, data_dir))
    return spark.createDataFrame([(text, terms)], "equation string, terms int")


def fold_grams(spark: SparkSession, data_dir: str) -> dict:
    """Gram matrix of every fold of the training rows: all that ridge searches need."""

    def build():
        train = train_rows(spark, data_dir)
        return M.gram_by_group(train, "fold", shift=M.column_means(train))

    return remembered(spark, data_dir, ("fold_grams",), build)


def ridge_grid(spark: SparkSession, data_dir: str) -> list[M.GridPoint]:
    """Three-fold ridge search over the penalty grid."""
    return M.ridge_grid_from_gram(fold_grams(spark, data_dir), RIDGE_GRID)


def ridge_cv_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and per-fold RMSE of each ridge penalty over three fixed folds."""
    return M.grid_table(spark, ridge_grid(spark, data_dir), "regParam", "double")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error of the ridge model without each feature in turn.

    The first row ('none') has all features. Every fit uses the same per-fold
    Gram matrices, less one row and column, so the table is read no more often
    than for a single model.
    """
    grams = fold_grams(spark, data_dir)
    rows = []
    for removed in [None, *FEATURES]:
        left = {fold: M.without_feature(gram, removed) for fold, gram in grams.items()}
        errors = M.ridge_grid_from_gram(left, [REG_PARAM])[0].fold_rmse
        rows.append((removed or "none", sum(errors) / len(errors), errors))
    return spark.createDataFrame(rows, "removed string, mean_rmse double, fold_rmse array<double>")


def ridge_best_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best penalty on all training rows and score the test rows."""
    best = M.best_point(ridge_grid(spark, data_dir)).value
    model = ridge_model(spark, data_dir, best)
    metrics = ev.regression_metrics(M.predict(model, test_rows(spark, data_dir), keep=[LABEL]))
    intercept = float(model.stages[-1].intercept)
    return metrics.select(F.lit(best).alias("regParam"), F.lit(intercept).alias("intercept"), "rmse", "r2")


def ridge_fit_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ridge objective solved by L-BFGS passes instead of a closed solve."""
    with kept_training_rows(spark, data_dir) as train:
        model = M.ridge_pipeline(REG_PARAM, solver="l-bfgs", max_iter=100, tol=1e-12).fit(train)
    iterations = int(model.stages[-1].summary.totalIterations)
    intercept, terms = M.linear_terms(model)
    rows = [("intercept", intercept, iterations)] + [(name, w, iterations) for _, name, w in terms]
    return spark.createDataFrame(rows, "term string, weight double, iterations int")


def per_mode_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ridge error per canonical game mode."""
    banded = with_mode(_banded(spark, data_dir, [LABEL, "matchType"]), modes(spark, data_dir))
    err = F.col("residual")
    return banded.groupBy("mode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("mean_residual"),
        F.avg((F.col("band") == 1).cast("double")).alias("within_1"),
    )


def mode_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ridge error per game mode, of the shared model and of the mode's own.

    Fits and errors come from one Gram matrix per mode and side, so the table is read
    twice, however many modes there are. The row 'all' scores every test row with its
    own mode's model. A mode without training rows keeps the shared model.
    """
    rows = with_mode(split_rows(spark, data_dir).select("side", "matchType", *FEATURES, LABEL), modes(spark, data_dir))
    sides = rows.select(F.concat("side", F.lit(":"), "mode").alias("part"), *FEATURES, LABEL)
    grams = M.gram_by_group(sides, "part", shift=M.column_means(rows))
    training, test = ({part.partition(":")[2]: g for part, g in grams.items() if part.startswith(side)} for side in ("training:", "test:"))
    if not training:
        return spark.createDataFrame([], MODE_MODELS)
    shared = M.ridge_from_gram(sum(training.values()), REG_PARAM)
    table, totals = [], [0.0, 0.0, 0.0]
    for mode, gram in sorted(test.items()):
        own = M.ridge_from_gram(training[mode], REG_PARAM) if mode in training else shared
        errors, count = [M.sse_from_gram(gram, *model) for model in (shared, own)], gram[0, 0]
        table.append((mode, int(training[mode][0, 0]) if mode in training else 0, int(count), *[float((e / count) ** 0.5) for e in errors]))
        totals = [a + b for a, b in zip(totals, [count, *errors])]
    if table:
        every = int(sum(g[0, 0] for g in training.values()))
        table.append(("all", every, int(totals[0]), *[float((e / totals[0]) ** 0.5) for e in totals[1:]]))
    return spark.createDataFrame(table, MODE_MODELS)


def scored_group_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the ridge scores of each held-out team disagree."""
    preds = holdout_predictions(spark, data_dir, keep=["groupId", "matchId", LABEL])
    return preds.groupBy("groupId").agg(
        F.min("matchId").alias("matchId"),
        F.count(F.lit(1)).alias("players"),
        F.min(LABEL).alias("label_min"),
        F.max(LABEL).alias("label_max"),
        F.avg(PREDICTION).alias("pred_mean"),
        (F.max(PREDICTION) - F.min(PREDICTION)).alias("pred_range"),
    )


def model_persist_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ridge model, load it in a new session and score with both."""
    model = ridge_model(spark, data_dir)
    path = output_folder(spark, "ridge_model")
    model.write().save(path)
    reloaded = PipelineModel.read().session(spark.newSession()).load(path)
    rows = test_rows(spark, data_dir)
    before = M.predict(model, rows).withColumnRenamed(PREDICTION, "before")
    both = M.predict(reloaded, before).withColumnRenamed(PREDICTION, "after")
    return both.select("Id", "before", "after")


def match_split_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge held-out error under the row split and under the match split.

    Teammates share one label, so a row split puts near-copies of test labels
    into training. Splitting by match keeps every team on one side; the gap
    between the two rows measures how much the row split flatters the model.
    """
    rows = split_rows(spark, data_dir).withColumn("match_side", split_side("matchId"))
    model = M.ridge_pipeline(REG_PARAM).fit(rows.where(F.col("match_side") == "training").select(*FEATURES, LABEL))
    match_metrics = ev.regression_metrics(
        M.predict(model, rows.where(F.col("match_side") == "test"), keep=[LABEL])
    ).select(F.lit("match").alias("split"), "rows", "rmse", "r2")
    row_metrics = ridge_holdout_metrics(spark, data_dir).select(F.lit("row").alias("split"), "rows", "rmse", "r2")
    return row_metrics.unionByName(match_metrics)


def team_context_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ridge error with a player's own statistics, and with context.

    Context is the team's mean and maximum of every feature and the player's rank
    in the match. Whole matches go to one side, so no team straddles the split. A
    player without a known team or match gets 0 for what is missing.
    """
    table, folder = players(spark, data_dir), output_folder(spark, "team_context")
    ranked = match_ranks(table, f"{folder}/ranks", keep=[*FEATURES, LABEL], with_team=True).where(complete_row())
    context = [c for kinds in (("_mean", "_max"), "_rank") for c in ranked.columns if c.endswith(kinds)]
    rows = ranked.select(
        split_side("matchId").alias("side"), *FEATURES, LABEL, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in context]
    )
    rows = written(rows, f"{folder}/rows")
    training, test = rows.where("side = 'training'"), rows.where("side = 'test'")

    def report(name: str, features: list[str]) -> DataFrame:
        model = M.ridge_pipeline(REG_PARAM, features=features).fit(training)
        error = ev.regression_metrics(M.predict(model, test, keep=[LABEL]))
        return training.agg(F.count(F.lit(1)).alias("training_rows")).join(error).select(
            F.lit(name).alias("feature_set"), F.lit(len(features)).alias("features"), "training_rows", F.col("rows").alias("test_rows"), "rmse", "r2"
        )

    return report("own", FEATURES).union(report("context", [*FEATURES, *context]))


def labelled_players(new: DataFrame, results: DataFrame) -> DataFrame:
    """New players whose team's result is known: Id, features and label, once per Id."""
    labels = results.where(is_present(LABEL)).groupBy("groupId", "matchId").agg(F.max(LABEL).alias(LABEL))
    typed = new.select("Id", "groupId", "matchId", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    known = typed.where(complete_row(FEATURES)).join(labels, ["groupId", "matchId"])
    return known.groupBy("Id").agg(F.min(F.struct(*FEATURES, LABEL)).alias("row")).select("Id", "row.*")


def refresh_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a refit with the newly labelled players beats the current model.

    Both models are judged on old and on new test rows. The better one on the new
    rows is chosen and saved for scoring; the current model stays on a tie.
    """
    folder, columns = output_folder(spark, "refresh"), [*FEATURES, LABEL]
    new = with_split(labelled_players(scoring_players(spark, data_dir), read_table(spark, data_dir, "team_results")))
    new = written(new.select("side", *columns), f"{folder}/new_rows")
    old_training, new_training = train_rows(spark, data_dir).select(*columns), new.where("side = 'training'").select(*columns)
    models = {
        "current": ridge_model(spark, data_dir),
        "refreshed": M.ridge_pipeline(REG_PARAM).fit(old_training.union(new_training)),
    }
    old_rows = old_training.count()
    counts = {"current": old_rows, "refreshed": old_rows + new_training.count()}

    def error(model: PipelineModel, rows: DataFrame) -> float | None:
        return ev.regression_metrics(M.predict(model, rows, keep=[LABEL])).first()["rmse"]

    old_test, new_test = test_rows(spark, data_dir), new.where("side = 'test'")
    errors = {name: (error(model, old_test), error(model, new_test)) for name, model in models.items()}
    better = errors["current"][1] is not None and errors["refreshed"][1] < errors["current"][1]
    chosen = "refreshed" if better else "current"
    models[chosen].write().save(f"{folder}/model")
    rows = [(name, counts[name], *errors[name], name == chosen) for name in models]
    return spark.createDataFrame(rows, "model string, training_rows long, old_rmse double, new_rmse double, chosen boolean")


def train_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and evaluate the ridge model on a folder of training CSV files.

    The files are read under the declared columns by position; text that is no
    number becomes null. One row: files and rows read, rows per side, and the
    held-out error. The modelling view is registered anew.
    """
    drop_view(spark, MODELLING_VIEW)
    text = StructType([StructField(name, StringType()) for name, _ in TRAINING_FIELDS])
    raw = read_csv_typed(spark, folder, text)
    typed = raw.select(*[(F.col(c) if kind == "string" else parse_double(c)).alias(c) for c, kind in TRAINING_FIELDS])
    register_view(modelling_view(typed), MODELLING_VIEW)
    rows = with_split(modelling_rows(typed))
    model = M.ridge_pipeline(REG_PARAM).fit(rows.where(F.col("side") == "training").select(*FEATURES, LABEL))
    # The listed files, so that one with nothing but a header counts as well.
    read = typed.agg(F.lit(len(raw.inputFiles())).cast("long").alias("files"), F.count(F.lit(1)).alias("file_rows"))
    sides = rows.agg(F.count(F.lit(1)).alias("modelling_rows"), F.count_if(F.col("side") == "training").alias("training_rows"))
    error = ev.regression_metrics(M.predict(model, rows.where(F.col("side") == "test"), keep=[LABEL]))
    return read.join(sides).join(error).select("files", "file_rows", "modelling_rows", "training_rows", F.col("rows").alias("test_rows"), "rmse", "r2")
