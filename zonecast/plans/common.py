"""Shared inputs of the jobs: tables, the modelling data and fitted models.

Fitted models are remembered per Spark application and state of the input files,
so jobs that report on the same model (metrics, rules, importances, scoring) fit
it once, and again after the player table changes. Only the models, which already live on the driver, are
remembered; row data is never held across jobs.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators.prepare import modelling_rows, with_split
from zonecast.schema import FEATURES, LABEL
from zonecast.session import run_folder, table_path
from zonecast.sources.tables import read_players, read_table

# Most parts that the rows of a tree or forest fit are dealt to; about one per core.
FIT_PARTS = 12
# Columns that trees split most, with steps within which players count as alike.
ALIKE = {"walkDistance": 150, "killPlace": 10, "boosts": 2, "weaponsAcquired": 2}
# Most whole numbers told apart when rows are cut into even ranges.
MOST_STEPS = 10_000

_memo: dict = {}
_memo_lock = threading.Lock()


def _state(spark: SparkSession, data_dir: str) -> tuple:
    """Names, sizes and times of the player table's files, summed up in one row."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, "player_stats"))
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.sum(each)).first())


def remembered(spark: SparkSession, data_dir: str, key: tuple, build: Callable):
    """A value built from the player table, once for each state of its files."""
    full, state = (spark.sparkContext.applicationId, data_dir, key), _state(spark, data_dir)
    with _memo_lock:
        if full in _memo and _memo[full][0] == state:
            return _memo[full][1]
    value = build()
    with _memo_lock:
        _memo[full] = state, value
    return value


def forget(spark: SparkSession, data_dir: str) -> None:
    """Let the next jobs on this folder fit their models anew."""
    with _memo_lock:
        for full in [f for f in _memo if f[:2] == (spark.sparkContext.applicationId, data_dir)]:
            del _memo[full]


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_players(spark, data_dir)


def modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_modes")


def stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stat_lines")


def scoring_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_players")


MODEL_KEEP = ["Id", "groupId", "matchId", "matchType"]


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling rows with Id, group, match and mode text, plus side and fold."""
    return with_split(modelling_rows(players(spark, data_dir), keep=MODEL_KEEP))


def spread(df: DataFrame, key: str = "Id", most: int = FIT_PARTS, alike: dict[str, int] | None = None) -> DataFrame:
    """Deal rows by ``key`` to ``spark.sql.shuffle.partitions`` parts in a fixed order.

    Tree and forest fits sample rows by partition and position. With this
    layout they repeat whatever the number of cores or input files. In every pass
    each part sends the split statistics of all open nodes, however few its rows. So
    there are ``most`` parts at most, else the shuffles would grow with parts times nodes.

    ``alike`` names columns and the widths of their steps. Rows of the same steps then
    lie side by side, and each part holds one range of the first column. Such rows reach
    the same nodes, so a part has statistics of few nodes to gather and to send.
    """
    parts = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), most)
    if not alike:
        return df.repartition(parts, key).sortWithinPartitions(*df.columns)
    part = _even_range(df, next(iter(alike)), key, parts)
    steps = [F.floor(F.col(c) / width) for c, width in alike.items()]
    return df.repartitionById(parts, part).sortWithinPartitions(*steps, *df.columns)


def _even_range(df: DataFrame, column: str, key: str, parts: int) -> Column:
    """Number of the range of ``column`` that a row is in; all ranges have about as many rows.

    Whole numbers up to ``MOST_STEPS`` are counted to find the bounds. Rows at a bound are
    dealt by ``key`` to the ranges that meet there, so a very common value fills several.
    """
    step = F.least(F.greatest(F.floor(column), F.lit(0)), F.lit(MOST_STEPS)).cast("int")
    counts = sorted(tuple(r) for r in df.groupBy(step.alias("step")).count().collect())
    total, seen, bounds = sum(n for _, n in counts), 0, []
    for value, n in counts:
        seen += n
        while len(bounds) < parts - 1 and seen * parts >= total * (len(bounds) + 1):
            bounds.append(value)
    ends = F.array(*[F.lit(b) for b in bounds]).cast("array<int>")
    first, last = F.size(F.filter(ends, lambda b: b < step)), F.size(F.filter(ends, lambda b: b <= step))
    return (first + F.pmod(F.xxhash64(key), last - first + 1)).cast("int")


@contextmanager
def kept_training_rows(spark: SparkSession, data_dir: str):
    """Features, label and fold of the training rows, persisted for repeated fits.

    Persisting uses memory with disk spill, so more rows than executor memory
    holds still work.
    """
    rows = split_rows(spark, data_dir).where(F.col("side") == "training").select("Id", "fold", *FEATURES, LABEL)
    train = spread(rows, alike=ALIKE).drop("Id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield train
    finally:
        train.unpersist()


def written(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write a table as Parquet and return it read back from storage."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def output_folder(spark: SparkSession, name: str) -> str:
    return run_folder(spark, name)
