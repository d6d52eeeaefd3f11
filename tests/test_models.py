"""Model fits checked against closed forms and model laws."""

import math

import numpy as np
from pyspark.sql import functions as F

from zonecast.operators import models as M
from zonecast.operators.splits import best_single_split
from zonecast.plans.trees import tree_nodes


def test_exact_line_gives_true_weights_ranked_by_size(spark):
    rows = [(float(a), float(b), float(2 + 3 * a - 5 * b)) for a in range(6) for b in range(5)]
    df = spark.createDataFrame([(b, a, y) for a, b, y in rows], "b double, a double, winPlacePerc double")
    model = M.ridge_pipeline(0.0, features=["b", "a"]).fit(df)
    ranked = M.ranked_terms(model)
    assert ranked[0][1] == "intercept" and math.isclose(ranked[0][3], 2.0, abs_tol=1e-9)
    assert [(r[1], round(r[3], 9)) for r in ranked[1:]] == [("b", -5.0), ("a", 3.0)]
    text, terms = M.linear_equation(model)
    assert terms == 3 and text.startswith("y = ")
    scored = df.withColumn("eq", F.expr(M.equation_expression(text)))
    assert scored.where(F.abs(F.col("eq") - F.col("winPlacePerc")) > 1e-9).count() == 0


def _ridge_numpy(x, y, lam):
    mx, my = x.mean(0), y.mean()
    sx, sy = x.std(0), y.std()
    z = (x - mx) / sx
    corr = z.T @ z / len(y)
    r = z.T @ (y - my) / len(y) / sy
    b = np.linalg.solve(corr + lam / sy * np.eye(x.shape[1]), r)
    w = b * sy / sx
    return my - w @ mx, w


def test_ridge_matches_closed_form_and_gram_solve(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3)) * [1.0, 10.0, 0.1] + [0, 5, 1]
    y = x @ [0.3, -0.02, 2.0] + rng.normal(scale=0.1, size=400)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, winPlacePerc double")
    b0, w0 = _ridge_numpy(x, y, 0.15)
    model = M.ridge_pipeline(0.15, features=["a", "b", "c"]).fit(df)
    assert np.allclose(model.stages[-1].coefficients.toArray(), w0, rtol=1e-8)
    assert math.isclose(model.stages[-1].intercept, b0, rel_tol=1e-8)
    gram = M.gram_by_group(df.withColumn("g", F.lit(0)), "g", ["a", "b", "c"])[0]
    b1, w1 = M.ridge_from_gram(gram, 0.15)
    assert np.allclose(w1, w0, rtol=1e-8) and math.isclose(b1, b0, rel_tol=1e-8)
    sse = M.sse_from_gram(gram, b1, w1)
    assert math.isclose(sse, float(((y - b1 - x @ w1) ** 2).sum()), rel_tol=1e-8)


def test_constant_feature_gets_zero_weight(spark):
    df = spark.createDataFrame([(float(i), 3.0, 0.1 * i) for i in range(20)], "a double, k double, winPlacePerc double")
    gram = M.gram_by_group(df.withColumn("g", F.lit(0)), "g", ["a", "k"])[0]
    _, w = M.ridge_from_gram(gram, 0.15)
    assert w[1] == 0.0
    model = M.ridge_pipeline(0.15, features=["a", "k"]).fit(df)
    assert model.stages[-1].coefficients[1] == 0.0


def test_iterative_fit_reaches_the_closed_form(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 2))
    y = x @ [0.5, -0.25] + 0.1
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, winPlacePerc double")
    closed = M.ridge_pipeline(0.15, features=["a", "b"]).fit(df).stages[-1]
    iterative = M.ridge_pipeline(0.15, features=["a", "b"], solver="l-bfgs", tol=1e-12).fit(df).stages[-1]
    assert np.allclose(iterative.coefficients.toArray(), closed.coefficients.toArray(), rtol=1e-3)


def test_step_function_gives_one_split_at_the_midpoint(spark):
    df = spark.createDataFrame([(float(x), 1.0 if x >= 5 else 0.0) for x in range(10)], "x double, winPlacePerc double")
    best = best_single_split(spark, df, ["x"]).first()
    assert (best["feature"], best["threshold"], best["left_rows"], best["right_rows"]) == ("x", 4.5, 5, 5)
    assert (best["left_mean"], best["right_mean"]) == (0.0, 1.0)
    assert math.isclose(best["gain"], 2.5)
    tree = M.tree_pipeline(3, 32, features=["x"]).fit(df)
    assert tree.stages[-1].numNodes == 3
    assert tree.stages[-1].featureImportances.toArray().tolist() == [1.0]


def test_all_constant_features_give_a_null_split(spark):
    df = spark.createDataFrame([(1.0, 0.2), (1.0, 0.8)], "x double, winPlacePerc double")
    rows = best_single_split(spark, df, ["x"]).collect()
    assert len(rows) == 1 and rows[0]["feature"] is None


def test_best_split_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    x = rng.integers(0, 6, size=(200, 3)).astype(float)
    y = (x[:, 1] > 2) * 0.6 + rng.random(200) * 0.3
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, winPlacePerc double")
    got = best_single_split(spark, df, ["a", "b", "c"], blocks=2).first()
    best = None
    for f in range(3):
        vals = np.unique(x[:, f])
        for lo, hi in zip(vals[:-1], vals[1:]):
            t = (lo + hi) / 2
            left, right = y[x[:, f] <= t], y[x[:, f] > t]
            gain = ((y - y.mean()) ** 2).sum() - ((left - left.mean()) ** 2).sum() - ((right - right.mean()) ** 2).sum()
            if best is None or gain > best[0] + 1e-12:
                best = (gain, f, t)
    assert got["feature"] == ["a", "b", "c"][best[1]] and got["threshold"] == best[2]
    assert math.isclose(got["gain"], best[0], rel_tol=1e-9)


def test_tree_node_table_laws(spark):
    rng = np.random.default_rng(5)
    x = rng.random((300, 2))
    y = np.where(x[:, 0] > 0.5, 0.8, 0.2) + x[:, 1] * 0.1
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, winPlacePerc double")
    model = M.tree_pipeline(4, 32, features=["a", "b"]).fit(df)
    path = spark.conf.get("spark.checkpoint.dir") + "/tree-law-model"
    model.write().overwrite().save(path)
    nodes = {r["node_id"]: r for r in tree_nodes(spark, model, path, ["a", "b"]).collect()}
    assert len(nodes) == model.stages[-1].numNodes
    leaves = [n for n in nodes.values() if n["is_leaf"]]
    assert sum(n["rows"] for n in leaves) == 300
    for n in nodes.values():
        kids = [k for k in nodes.values() if k["parent_id"] == n["node_id"]]
        if not n["is_leaf"]:
            assert len(kids) == 2 and sum(k["rows"] for k in kids) == n["rows"]
    for leaf in leaves:
        cond = leaf["path"] or "true"
        mean = df.where(cond).agg(F.avg("winPlacePerc")).first()[0]
        assert math.isclose(leaf["prediction"], mean, rel_tol=1e-9)


def test_forest_prediction_is_mean_of_trees_and_importances_sum_to_one(spark):
    rng = np.random.default_rng(9)
    x = rng.random((200, 3))
    y = x[:, 0] * 0.7 + x[:, 2] * 0.2
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, winPlacePerc double")
    model = M.forest_pipeline(5, 3, 16, features=["a", "b", "c"]).fit(df)
    forest = model.stages[-1]
    assert math.isclose(sum(forest.featureImportances.toArray()), 1.0, rel_tol=1e-9)
    scored = model.transform(df).select("features", "Prediction_WP").limit(20).collect()
    for r in scored:
        mean = np.mean([t.predict(r["features"]) for t in forest.trees])
        assert math.isclose(r["Prediction_WP"], mean, rel_tol=1e-9)


def test_forest_node_tables_partition_each_bootstrap_sample(spark):
    from zonecast.plans.trees import forest_nodes

    rng = np.random.default_rng(4)
    x = rng.random((150, 2))
    y = x[:, 0] * 0.5 + x[:, 1] * 0.1
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, winPlacePerc double")
    model = M.forest_pipeline(3, 3, 16, features=["a", "b"]).fit(df)
    path = spark.conf.get("spark.checkpoint.dir") + "/forest-law-model"
    model.write().overwrite().save(path)
    rows = forest_nodes(spark, model, path, ["a", "b"]).collect()
    trees = model.stages[-1].trees
    assert sorted({r["tree_id"] for r in rows}) == list(range(len(trees)))
    for t, tree in enumerate(trees):
        nodes = {r["node_id"]: r for r in rows if r["tree_id"] == t}
        assert len(nodes) == tree.numNodes
        for n in nodes.values():
            if not n["is_leaf"]:
                kids = [k for k in nodes.values() if k["parent_id"] == n["node_id"]]
                assert sum(k["rows"] for k in kids) == n["rows"]


def test_shifted_grams_give_the_same_fold_errors(spark):
    rng = np.random.default_rng(21)
    x = rng.normal(size=(600, 2)) * [1.0, 50.0] + [3.0, 1000.0]
    y = x @ [0.2, 0.001] + rng.normal(scale=0.05, size=600)
    fold = rng.integers(0, 3, size=600)
    rows = [(float(a), float(b), float(t), int(f)) for (a, b), t, f in zip(x, y, fold)]
    df = spark.createDataFrame(rows, "a double, b double, winPlacePerc double, fold int")
    plain = M.ridge_grid_from_gram(M.gram_by_group(df, "fold", ["a", "b"]), [0.0, 0.15])
    shift = M.column_means(df, ["a", "b"])
    shifted = M.ridge_grid_from_gram(M.gram_by_group(df, "fold", ["a", "b"], shift=shift), [0.0, 0.15])
    for p, q in zip(plain, shifted):
        assert np.allclose(p.fold_rmse, q.fold_rmse, rtol=1e-9)
    for lam, point in zip([0.0, 0.15], shifted):
        for k in range(3):
            fit_rows, held = fold != k, fold == k
            b, w = _ridge_numpy(x[fit_rows], y[fit_rows], lam)
            rmse = float(np.sqrt(np.mean((y[held] - b - x[held] @ w) ** 2)))
            assert math.isclose(point.fold_rmse[k], rmse, rel_tol=1e-8)


def test_fits_write_no_checkpoints(spark):
    assert all(p.getStages()[-1].getCheckpointInterval() == -1 for p in (M.tree_pipeline(), M.forest_pipeline()))
