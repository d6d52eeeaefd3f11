"""Tree and forest jobs: cross-validated searches, held-out metrics, rules,
importances, the three-model comparison and the exact best single split."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators import evaluate as ev
from zonecast.operators import models as M
from zonecast.operators.splits import best_single_split as exact_split
from zonecast.plans.common import kept_training_rows, output_folder, remembered
from zonecast.plans.ridge import ridge_model, test_rows, train_rows
from zonecast.schema import FEATURES, LABEL, NUM_FOLDS, PREDICTION, SEED

# Tuning grids and fixed settings of the two tree models: tree depths searched
# at 100 bins; forest bin counts searched for 24 trees of depth at most 10.
TREE_DEPTHS = [14, 15]
TREE_BINS = 100
FOREST_BINS = [50, 100]
FOREST_TREES = 24
FOREST_DEPTH = 10
# Candidate fits submitted at once during a search. Each holds its own copy of the
# binned rows, so more of them need more executor memory.
SEARCH_PARALLELISM = 2


@dataclass
class Search:
    points: list[M.GridPoint]
    best: float
    model: PipelineModel
    path: str


def _search(spark: SparkSession, data_dir: str, kind: str) -> Search:
    if kind == "tree":
        make = lambda depth: M.tree_pipeline(int(depth), TREE_BINS, SEED)
        validate = lambda train: cross_validate_depths(train, make, TREE_DEPTHS)
    else:
        make = lambda bins: M.forest_pipeline(FOREST_TREES, FOREST_DEPTH, int(bins), SEED)
        validate = lambda train: M.cross_validate(train, make, FOREST_BINS, "fold", NUM_FOLDS, parallelism=SEARCH_PARALLELISM)

    def build():
        with kept_training_rows(spark, data_dir) as train:
            points = validate(train)
            best = M.best_point(points).value
            model = make(best).fit(train)
        path = output_folder(spark, f"{kind}_model")
        model.write().save(path)
        return Search(points, best, model, path)

    return remembered(spark, data_dir, (kind, "search"), build)


def cut_predictions(nodes: dict, depths: list[int]) -> list[tuple]:
    """What each leaf would predict in a tree grown to each of ``depths`` only.

    ``nodes`` are the saved nodes by id. Leaves are numbered from left to right, as
    the fitted tree numbers them. A leaf's ancestor at a smaller depth is the leaf
    that the smaller tree has in its place.
    """
    rows, stack = [], [(0, [])]
    while stack:
        node, above = stack.pop()
        seen = [*above, float(nodes[node]["prediction"])]
        if nodes[node]["leftChild"] < 0:
            rows.append((float(len(rows)), *[seen[min(depth, len(above))] for depth in depths]))
        else:
            stack += [(nodes[node]["rightChild"], seen), (nodes[node]["leftChild"], seen)]
    return rows


def cross_validate_depths(train: DataFrame, make: Callable[[float], Pipeline], depths: list[int]) -> list[M.GridPoint]:
    """Mean k-fold RMSE of each tree depth, from one fit per fold.

    A shallower tree is the top of a deeper one, so the deepest is fitted and read at
    every depth.
    """
    spark = train.sparkSession
    names = [f"p{depth}" for depth in depths]

    def errors(fold: int) -> list[float]:
        model = make(max(depths)).fit(train.where(F.col("fold") != fold))
        path = output_folder(spark, "tree_fold")
        model.write().save(path)
        nodes = {r["id"]: r for r in _saved_nodes(spark, model, path).collect()}
        cuts = spark.createDataFrame(cut_predictions(nodes, depths), ", ".join(f"{c} double" for c in ["leaf", *names]))
        model.stages[-1].set(model.stages[-1].leafCol, "leaf")
        held_out = model.transform(train.where(F.col("fold") == fold)).select(LABEL, "leaf").join(F.broadcast(cuts), "leaf")
        row = held_out.agg(*[F.sqrt(F.avg((F.col(LABEL) - F.col(c)) ** 2)).alias(c) for c in names]).first()
        return [float(row[c]) if row[c] is not None else float("nan") for c in names]

    with ThreadPoolExecutor(max_workers=SEARCH_PARALLELISM) as pool:
        folds = list(pool.map(errors, range(NUM_FOLDS)))
    return [M.GridPoint(depth, [fold[i] for fold in folds]) for i, depth in enumerate(depths)]


def tree_search(spark: SparkSession, data_dir: str) -> Search:
    """Depth search for the regression tree; the refit best model is saved."""
    return _search(spark, data_dir, "tree")


def forest_search(spark: SparkSession, data_dir: str) -> Search:
    """Bin-count search for the forest; the refit best model is saved."""
    return _search(spark, data_dir, "forest")


def tree_cv_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and per-fold RMSE of the regression tree for depths 14 and 15."""
    return M.grid_table(spark, tree_search(spark, data_dir).points, "maxDepth", "int")


def forest_cv_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and per-fold RMSE of the 24-tree forest for 50 and 100 bins."""
    return M.grid_table(spark, forest_search(spark, data_dir).points, "maxBins", "int")


def _holdout(spark: SparkSession, data_dir: str, search: Search, param: str) -> DataFrame:
    preds = M.predict(search.model, test_rows(spark, data_dir), keep=[LABEL])
    return ev.regression_metrics(preds).select("rows", F.lit(int(search.best)).alias(param), "rmse", "r2")


def tree_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows, chosen depth, RMSE and R-squared of the tuned tree."""
    return _holdout(spark, data_dir, tree_search(spark, data_dir), "maxDepth")


def forest_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows, chosen bin count, RMSE and R-squared of the tuned forest."""
    return _holdout(spark, data_dir, forest_search(spark, data_dir), "maxBins")


NODE_SCHEMA = (
    "node_id int, parent_id int, depth int, is_leaf boolean, feature string, threshold double, "
    "prediction double, rows bigint, path string"
)


def _saved_nodes(spark: SparkSession, model: PipelineModel, model_path: str) -> DataFrame:
    """Node data of a saved tree or forest pipeline, one row per node.

    A single tree stores node columns directly; a forest nests them under
    ``nodeData`` next to ``treeID``. Only the regressor stage stores data.
    """
    last = len(model.stages) - 1
    data = spark.read.parquet(f"{model_path}/stages/{last}_{model.stages[last].uid}/data")
    if "nodeData" in data.columns:
        data = data.select("treeID", "nodeData.*")
    else:
        data = data.withColumn("treeID", F.lit(0))
    return data.select(
        "treeID", "id", "prediction", "rawCount", "leftChild", "rightChild",
        F.col("split.featureIndex").alias("fi"), F.col("split.leftCategoriesOrThreshold").alias("thr"),
    )


def _walk(nodes: dict, features: list[str]) -> list[tuple]:
    """Parents, depths and path conditions from the root (node 0) down."""
    rows = []
    stack = [(0, None, 0, "")]
    while stack:
        node_id, parent, depth, path = stack.pop()
        r = nodes[node_id]
        leaf = r["leftChild"] < 0
        feature = None if leaf else features[r["fi"]]
        threshold = None if leaf else float(r["thr"][0])
        rows.append((node_id, parent, depth, leaf, feature, threshold, float(r["prediction"]), int(r["rawCount"]), path))
        if not leaf:
            joiner = " AND " if path else ""
            stack.append((r["rightChild"], node_id, depth + 1, f"{path}{joiner}{feature} > {threshold!r}"))
            stack.append((r["leftChild"], node_id, depth + 1, f"{path}{joiner}{feature} <= {threshold!r}"))
    return rows


def tree_nodes(spark: SparkSession, model: PipelineModel, model_path: str, features: list[str] = FEATURES) -> DataFrame:
    """Node table of a saved tree pipeline: ids, parents, depth, split, path.

    The saved model's node data is read with Spark; the walk from the root
    that assigns parents, depths and path text runs on the driver, over at
    most 2^(maxDepth+1) nodes — the size of the model, not of the data.
    """
    nodes = {r["id"]: r for r in _saved_nodes(spark, model, model_path).collect()}
    return spark.createDataFrame(_walk(nodes, features), NODE_SCHEMA)


def forest_nodes(spark: SparkSession, model: PipelineModel, model_path: str, features: list[str] = FEATURES) -> DataFrame:
    """The node table of every tree of a saved forest, keyed by tree_id."""
    by_tree: dict[int, dict] = {}
    for r in _saved_nodes(spark, model, model_path).collect():
        by_tree.setdefault(r["treeID"], {})[r["id"]] = r
    rows = [(tree_id, *row) for tree_id, nodes in sorted(by_tree.items()) for row in _walk(nodes, features)]
    return spark.createDataFrame(rows, "tree_id int, " + NODE_SCHEMA)


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned tree's splits and leaves as a node table with path conditions."""
    search = tree_search(spark, data_dir)
    return tree_nodes(spark, search.model, search.path)


def forest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits and leaves of every tree of the tuned forest, keyed by tree."""
    search = forest_search(spark, data_dir)
    return forest_nodes(spark, search.model, search.path)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 features ranked by share of impurity reduction in the tuned tree
    and the tuned forest."""
    rows = M.importance_rows(tree_search(spark, data_dir).model, "tree")
    rows += M.importance_rows(forest_search(spark, data_dir).model, "forest")
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge, tuned tree and tuned forest on the same held-out rows, one pass."""
    models = {
        "ridge": ridge_model(spark, data_dir),
        "tree": tree_search(spark, data_dir).model,
        "forest": forest_search(spark, data_dir).model,
    }
    scored = test_rows(spark, data_dir).select(*FEATURES, LABEL)
    for name, model in models.items():
        scored = M.predict(model, scored).withColumnRenamed(PREDICTION, f"p_{name}")
    return ev.compare_predictions(scored, {name: f"p_{name}" for name in models})


def best_single_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact depth-one tree over the training rows."""
    return exact_split(spark, train_rows(spark, data_dir))
