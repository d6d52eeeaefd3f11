"""Session helpers: the shared work folder and input spreading."""

import subprocess
import sys

from zonecast.plans.common import FIT_PARTS, spread
from zonecast.session import run_folder, shared_root


def test_run_folders_are_fresh_under_the_shared_root(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_spread_gives_one_layout_for_any_input(spark):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(100).selectExpr("id % 7 AS Id", "id AS value")
    layouts = [spread(df).rdd.glom().collect() for df in (rows.coalesce(1), rows.repartition(parts + 3))]
    assert layouts[0] == layouts[1] and len(layouts[0]) == parts


def test_spread_bounds_its_parts(spark):
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        spreads = spread(spark.range(100).selectExpr("id AS Id"))
        assert spreads.rdd.getNumPartitions() == FIT_PARTS < 40 and spreads.count() == 100
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)


FRESH = """
import sys
from zonecast.session import build_session
from zonecast.plans import explore, profile, trees
spark = build_session("local[2]", conf={"spark.sql.shuffle.partitions": "4"})
for job in (profile.distinct_player_rows, trees.best_single_split, explore.split_train_test):
    assert job(spark, sys.argv[1]).count() > 0
"""


def test_jobs_run_without_a_preset_folder(small_dir):
    subprocess.run([sys.executable, "-c", FRESH, small_dir], check=True, timeout=600)


def test_alike_rows_share_parts_of_even_size_in_a_fixed_order(spark):
    """A third of the rows walk nowhere, more than fit into one part."""
    rows = spark.range(6_000).selectExpr("id AS Id", "greatest(hash(id) % 3000 + 1000, 0) * 1.0D AS walkDistance", "id % 90 AS killPlace")
    steps = {"walkDistance": 150, "killPlace": 10}
    layouts = [spread(df, alike=steps).rdd.glom().collect() for df in (rows.coalesce(1), rows.repartition(11))]
    assert layouts[0] == layouts[1] and sum(map(len, layouts[0])) == 6_000
    assert max(map(len, layouts[0])) < 1.3 * 6_000 / len(layouts[0])
    ranges = [(min(r.walkDistance for r in part), max(r.walkDistance for r in part)) for part in layouts[0]]
    assert all(before[1] < after[0] + 1 for before, after in zip(ranges, ranges[1:]))
    for part in layouts[0]:
        cells = [(r.walkDistance // 150, r.killPlace // 10) for r in part]
        assert cells == sorted(cells)
    assert spread(rows.limit(0), alike=steps).count() == 0
