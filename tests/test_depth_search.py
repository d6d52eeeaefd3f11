"""Tree depths judged from one fit per fold, and ridge sums by matrix products."""

import numpy as np
import pytest

from zonecast.operators import models as M
from zonecast.plans.common import kept_training_rows
from zonecast.plans.trees import cross_validate_depths


def test_one_fit_gives_the_errors_of_separate_fits(spark, small_dir, monkeypatch):
    make, fits = (lambda depth: M.tree_pipeline(int(depth), 30, 1)), []

    def counted(depth):
        fits.append(depth)
        return make(depth)

    with kept_training_rows(spark, small_dir) as train:
        found = cross_validate_depths(train, counted, [2, 5, 9])
        apart = M.cross_validate(train, make, [2, 5, 9])
    assert fits == [9, 9, 9]
    for one, other in zip(found, apart):
        assert one.value == other.value and one.fold_rmse == pytest.approx(other.fold_rmse, rel=1e-9)


def test_the_lowest_mean_error_is_best_and_ties_go_to_the_smaller_value(spark):
    points = [M.GridPoint(3, [0.5, 0.1]), M.GridPoint(2, [0.2, 0.2]), M.GridPoint(1, [0.2, 0.2]), M.GridPoint(0, [0.1, 0.9])]
    assert M.best_point(points).value == 1
    assert [r[0] for r in M.grid_table(spark, points, "depth", "int").where("best").collect()] == [1]


@pytest.mark.parametrize("kind, values", [("int", [0, 1, 2]), ("string", ["a", "b", None])])
def test_grams_equal_numpy(spark, kind, values):
    rng = np.random.default_rng(3)
    rows = [(values[i % 3], *rng.normal(loc=1e6, size=3).tolist()) for i in range(500)]
    df = spark.createDataFrame(rows, f"g {kind}, a double, b double, y double").repartition(3)
    shift = np.full(3, 1e6)
    found = M.gram_by_group(df, "g", ["a", "b"], "y", shift)
    assert set(found) == {v for v in values if v is not None}
    for value, gram in found.items():
        z = np.array([[1.0, *(np.array(r[1:]) - shift)] for r in rows if r[0] == value])
        assert np.allclose(gram, z.T @ z, rtol=1e-9, atol=1e-9)
    assert M.gram_by_group(df.limit(0), "g", ["a", "b"], "y") == {}
