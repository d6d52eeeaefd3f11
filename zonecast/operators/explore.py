"""Exploration: feature/label pairs, screening, binned shapes, summaries,
correlations, quantiles and drift.

Per-column statistics are computed in a single pass: rows are unpivoted to
(column, value) pairs and aggregated by column, with a map-side partial step
that leaves one row per column and partition before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.columns import is_present, present_or_null
from zonecast.schema import FEATURES, LABEL

# Most rows of one match that a single task ranks; ordinary matches have about a hundred.
MATCH_ROWS = 10_000
# Rows to a part when matches are ranked, few enough to be sorted in memory.
PART_ROWS = 500_000


def feature_label_pairs(df: DataFrame, candidates: Sequence[str], label: str = LABEL) -> DataFrame:
    """One row per input row and candidate: (feature, value, label).

    ``unpivot`` is a narrow Expand: no shuffle, values pass unchanged.
    """
    return df.select(*candidates, label).unpivot(label, list(candidates), "feature", "value").select(
        "feature", "value", label
    )


def long_values(df: DataFrame, columns: Sequence[str], name: str = "feature", extra: dict | None = None) -> DataFrame:
    """One row per input row and column: (name, x, *extra), ``extra`` mapping
    output names to columns carried along.

    Per-column statistics are then one small aggregate grouped by column, which
    stays in generated code and reduces map-side to one row per column and
    partition, instead of one very wide aggregate over all columns.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("x")) for c in columns]))
    extra = extra or {}
    carried = [c.alias(n) for n, c in extra.items()]
    return df.select(pairs.alias("_p"), *carried).select(f"_p.{name}", "_p.x", *extra.keys())


def screen_features(df: DataFrame, candidates: Sequence[str], label: str = LABEL, min_abs_corr: float = 0.1) -> DataFrame:
    """Pearson correlation of each candidate with the label and a weak flag.

    Each candidate uses the rows where it and the label are both present. A
    constant side gives a null correlation; weak means null or |corr| below
    ``min_abs_corr``. rank orders by |corr| descending, nulls last, then name.
    """
    pairs = long_values(df, candidates, extra={"y": F.col(label)}).where(is_present("x") & is_present("y"))
    stats = pairs.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("_c"),
        F.stddev_pop("x").alias("_sx"),
        F.stddev_pop("y").alias("_sy"),
    )
    named = df.sparkSession.createDataFrame([(c,) for c in candidates], "feature string")
    # Spark's own correlation fails on a constant column.
    corr = F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_c") / F.col("_sx") / F.col("_sy"))
    long = F.broadcast(named).join(stats, "feature", "left").select(
        "feature", F.coalesce("n", F.lit(0)).alias("n"), corr.alias("corr")
    )
    weak = F.col("corr").isNull() | (F.abs("corr") < min_abs_corr)
    rank = F.row_number().over(Window.orderBy(F.abs("corr").desc_nulls_last(), "feature")).cast("int")
    return long.select("feature", "n", "corr", weak.alias("weak"), rank.alias("rank"))


def shared_information(df: DataFrame, candidates: Sequence[str], label: str = LABEL, bins: int = 10) -> DataFrame:
    """How much each candidate tells about the label, whatever the shape of their relation.

    Values are cut into ``bins`` groups of about equal size, and the mutual information
    of the joint counts is given in bits: 0 if independent. A correlation misses a
    U-shaped relation, this does not. Returns feature, rows, information (null without
    rows) and rank. After two passes only bins x bins counts per candidate remain.
    """
    pairs = long_values(df, candidates, extra={"y": F.col(label).cast("double")}).where(is_present("x") & is_present("y"))
    shares = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    cuts = pairs.groupBy("feature").agg(F.percentile_approx("x", shares, 10_000).alias("xs"), F.percentile_approx("y", shares, 10_000).alias("ys"))
    group = lambda value, ends: F.size(F.filter(F.array_distinct(ends), lambda end: F.col(value) > end))
    placed = pairs.join(F.broadcast(cuts), "feature").select("feature", group("x", F.col("xs")).alias("bx"), group("y", F.col("ys")).alias("by"))
    joint = placed.groupBy("feature", "bx", "by").agg(F.count(F.lit(1)).alias("n"))
    total = lambda *keys: F.sum("n").over(Window.partitionBy("feature", *keys))
    each = joint.select("feature", "n", total().alias("rows"), total("bx").alias("nx"), total("by").alias("ny"))
    bits = F.sum(F.col("n") / F.col("rows") * F.log2(F.col("n") * F.col("rows") / (F.col("nx") * F.col("ny"))))
    found = each.groupBy("feature").agg(F.sum("n").alias("rows"), F.greatest(bits, F.lit(0.0)).alias("information"))
    named = df.sparkSession.createDataFrame([(c,) for c in candidates], "feature string")
    rank = F.row_number().over(Window.orderBy(F.col("information").desc_nulls_last(), "feature")).cast("int")
    return named.join(found, "feature", "left").select("feature", F.coalesce("rows", F.lit(0)).alias("rows"), "information", rank.alias("rank"))


def binned_label_means(df: DataFrame, candidates: Sequence[str], label: str = LABEL, bins: int = 10) -> DataFrame:
    """Mean label per equal-width bin of each candidate.

    Bounds come from one aggregate whose size is two numbers per candidate;
    it is broadcast to the unpivoted rows, then (feature, bin) is aggregated
    with a map-side partial step.
    """
    pairs = feature_label_pairs(df, candidates, label).where(is_present("value") & is_present(label))
    bounds = pairs.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    x, lo, hi = F.col("value"), F.col("lo"), F.col("hi")
    raw_bin = F.floor(F.lit(float(bins)) * (x - lo) / (hi - lo)).cast("int") + 1
    bin_ = F.when(hi == lo, F.lit(1)).when(x == hi, F.lit(bins)).otherwise(raw_bin)
    binned = pairs.join(F.broadcast(bounds), "feature").withColumn("bin", bin_)
    return binned.groupBy("feature", "bin").agg(
        (F.first("lo") + (F.col("bin") - 1) * (F.first("hi") - F.first("lo")) / F.lit(float(bins))).alias("bin_low"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(label).alias("mean_label"),
    )


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count/missing/mean/spread/range of numeric columns, one pass.

    present counts values neither null nor NaN; statistics use those values.
    """
    v = F.when(~F.isnan("x"), F.col("x"))
    present = F.count(v)
    stats = long_values(df, columns, "column").groupBy("column").agg(
        present.alias("present"),
        F.count_if(F.col("x").isNull()).alias("nulls"),
        F.count_if(F.isnan("x")).alias("nans"),
        F.avg(v).alias("mean"),
        F.when(present >= 2, F.stddev_samp(v)).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    return stats


def correlation_matrix(spark, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All ordered pairs (left, right, corr); symmetric by construction.

    MLlib's Pearson correlation computes the whole matrix in one distributed
    pass over assembled vectors; only the p x p matrix reaches the driver. A
    pair with a constant variable is null; the diagonal is 1 otherwise.
    """
    cols = list(columns)
    vectors = VectorAssembler(inputCols=cols, outputCol="_v").transform(df.select(*cols)).select("_v")
    matrix = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
    variances = df.agg(*[(F.var_pop(c) > 0).alias(f"v_{i}") for i, c in enumerate(cols)]).first()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            ok = variances[f"v_{i}"] and variances[f"v_{j}"]
            value = 1.0 if i == j else float(matrix[min(i, j), max(i, j)])
            rows.append((a, b, value if ok and not math.isnan(value) else None))
    return spark.createDataFrame(rows, "left string, right string, corr double")


def quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each column over present values, one pass.

    ``percentile_approx`` keeps a mergeable sketch per partition and column,
    so the work is distributed; its rank error is about n / accuracy.
    """
    probs = [float(p) for p in probabilities]
    sketches = (
        long_values(df, columns, "column")
        .where(is_present("x"))
        .groupBy("column")
        .agg(F.percentile_approx("x", probs, accuracy).alias("q"))
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))
    return sketches.select("column", F.inline(pairs))


def moments(df: DataFrame, columns: Sequence[str], prefix: str) -> DataFrame:
    """Population mean and standard deviation per column over present values."""
    return (
        long_values(df, columns)
        .where(is_present("x"))
        .groupBy("feature")
        .agg(F.avg("x").alias(f"{prefix}_mean"), F.stddev_pop("x").alias(f"{prefix}_std"))
    )


def drift(train: DataFrame, score: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Shift of each feature's mean between two tables, in training std units."""
    named = train.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    a = moments(train, columns, "train")
    b = moments(score, columns, "score")
    shift = F.when(F.col("train_std") != 0, (F.col("score_mean") - F.col("train_mean")) / F.col("train_std"))
    return (
        F.broadcast(named)
        .join(a, "feature", "left")
        .join(b, "feature", "left")
        .select("feature", "train_mean", "train_std", "score_mean", "score_std", shift.alias("shift"))
    )


def _team_statistics(features: list[str]) -> list[tuple[str, Column]]:
    """Name and aggregate of every team statistic: mean and maximum of each feature."""
    return [(f"{c}_{name}", f(present_or_null(c))) for c in features for name, f in (("mean", F.avg), ("max", F.max))]


def team_features(players: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Mean and maximum of every feature per team, over its distinct rows.

    Nulls and NaN are left out; repeated rows count once.
    """
    return players.distinct().groupBy("matchId", "groupId").agg(*[value.alias(name) for name, value in _team_statistics(features)])


def match_ranks(
    players: DataFrame, folder: str, features: list[str] = FEATURES, keep: list[str] = (), most: int = MATCH_ROWS, with_team: bool = False
) -> DataFrame:
    """Share of the match's other players with a smaller value, per row and feature.

    Counts the match's distinct rows; nulls and NaN are left out and get no rank,
    nor do rows without a matchId. Equal values share a rank. The rows of an ordinary
    match meet in one task; those of a match with more than ``most`` rows are ranked
    without ever being in one place. The columns in ``keep`` follow the ranks unchanged.
    The sizes of the matches and the steps for large ones are written to ``folder``.

    ``with_team`` adds the statistics of ``team_features``; they are null for a player
    without a match or team. A team is part of its match, so they take no further shuffle.
    """
    players.groupBy("matchId").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/matches")
    matches = players.sparkSession.read.parquet(f"{folder}/matches").where(F.col("matchId").isNotNull())
    large = matches.where(F.col("rows") > most).select("matchId")
    rows, largest = matches.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.max("rows")).first()

    parts = max(int(players.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // PART_ROWS + 1)
    ordinary = players.where(F.col("matchId").isNotNull()).join(large, "matchId", "left_anti")
    unranked = [F.lit(None).cast("double").alias(f"{c}_rank") for c in features]
    statistics = _team_statistics(features) if with_team else []
    unknown = [F.lit(None).cast("double").alias(name) for name, _ in statistics]
    found = _ranks_of_ordinary_matches(ordinary, parts, features, keep, statistics).union(
        players.where(F.col("matchId").isNull()).select("Id", "matchId", *unranked, *keep, *unknown)
    )
    if (largest or 0) > most:
        crowded = players.join(large, "matchId", "left_semi")
        if with_team:
            names = [name for name, _ in statistics]
            crowded = crowded.join(team_features(crowded, features), ["matchId", "groupId"], "left").select(*players.columns, *names)
            keep = [*keep, *names]
        found = found.union(_ranks_of_large_matches(crowded, folder, features, keep))
    return found


def _ranks_of_ordinary_matches(
    players: DataFrame, parts: int, features: list[str], keep: list[str], statistics: list[tuple[str, Column]]
) -> DataFrame:
    """Ranks of matches whose rows fit into one task. One shuffle brings them together."""
    names = [f"{c}_rank" for c in features]

    def rank(match: pa.Table) -> pa.Table:
        columns = {name: match[name] for name in match.column_names if name != "_copies"}
        for name in names:
            values = columns[name].to_numpy()
            missing = np.isnan(values)
            ordered = np.sort(values[~missing])
            columns[name] = pa.array(np.searchsorted(ordered, values) / max(len(ordered) - 1, 1), mask=missing)
        copies, ranked = match["_copies"].to_numpy(), pa.table(columns)
        return ranked if copies.max() == 1 else ranked.take(np.repeat(np.arange(len(copies)), copies))

    distinct = players.repartition(parts, "matchId").groupBy(*players.columns).agg(F.count(F.lit(1)).alias("_copies"))
    team = Window.partitionBy("matchId", "groupId")
    # One array takes less time on its way through Arrow than a column for each statistic.
    packed = F.array(*[value.over(team) for _, value in statistics])
    shared = [F.when(F.col("groupId").isNotNull(), packed).alias("_team")] if statistics else []
    values = [F.col(c).cast("double").alias(name) for c, name in zip(features, names)]
    rows = distinct.select("Id", "matchId", *values, *keep, *shared, "_copies")
    ranked = rows.groupBy("matchId").applyInArrow(rank, rows.drop("_copies").schema)
    return ranked.select("Id", "matchId", *names, *keep, *[F.get("_team", F.lit(i)).alias(name) for i, (name, _) in enumerate(statistics)])


def _ranks_of_large_matches(players: DataFrame, folder: str, features: list[str], keep: list[str]) -> DataFrame:
    """Ranks in matches of any size: values are counted first and then summed up range
    by range, so no task ever holds a whole match. Both intermediate tables are
    written to ``folder``."""
    spark = players.sparkSession
    match = ["matchId", "feature"]
    values = long_values(players.distinct(), features, extra={"matchId": F.col("matchId")}).where(is_present("x"))
    counts = values.groupBy(*match, "x").agg(F.count(F.lit(1)).alias("n"))
    counts.repartitionByRange(*match, "x").withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/values")
    counts = spark.read.parquet(f"{folder}/values")

    earlier = (Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*match)
    ranges = counts.groupBy(*match, "part").agg(F.sum("n").alias("size")).select(
        *match, "part",
        F.coalesce(F.sum("size").over(whole.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("before"),
        F.sum("size").over(whole).alias("total"),
    )
    below = F.coalesce(F.sum("n").over(Window.partitionBy(*match, "part").orderBy("x").rowsBetween(*earlier)), F.lit(0))
    ranks = counts.withColumn("below", below).join(ranges, [*match, "part"]).select(
        *match, "x", ((F.col("before") + F.col("below")) / F.greatest(F.col("total") - 1, F.lit(1))).alias("rank")
    )

    players.select(*dict.fromkeys(["Id", "matchId", *features, *keep])).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    asked = long_values(rows, features, extra={"row": F.col("row"), "matchId": F.col("matchId")}).where(is_present("x"))
    columns = [F.max(F.when(F.col("feature") == c, F.col("rank"))).alias(f"{c}_rank") for c in features]
    found = asked.join(ranks, [*match, "x"]).groupBy("row").agg(*columns)
    return rows.join(found, "row", "left").select("Id", "matchId", *[f"{c}_rank" for c in features], *keep)
