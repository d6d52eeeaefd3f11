"""Cleaning, column pruning, splitting, folds and feature vectors."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.columns import hash_bucket, is_present
from zonecast.schema import (
    FEATURES,
    FIRST_DROP,
    LABEL,
    MODELLING_COLUMNS,
    NUM_FOLDS,
    SECOND_DROP,
    SEED,
    TEST_FRACTION,
)


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Remove named columns, keeping the order of the rest."""
    return df.drop(*names)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``subset`` (all columns by default)."""
    return df.na.drop(how="any", subset=subset)


def complete_row(columns: list[str] = MODELLING_COLUMNS) -> Column:
    """True when none of ``columns`` is null or NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_present(c)
    return cond


def modelling_view(players: DataFrame) -> DataFrame:
    """The 17-column modelling view: prune 12 columns, then drop incomplete rows.

    Pruning comes first, so nulls in pruned columns never remove a row.
    """
    pruned = drop_columns(drop_columns(players, FIRST_DROP), SECOND_DROP)
    return drop_incomplete(pruned).select(*MODELLING_COLUMNS)


def modelling_rows(players: DataFrame, keep: list[str] = ("Id",)) -> DataFrame:
    """Rows the modelling view keeps, with identifying columns carried along."""
    return players.where(complete_row()).select(*keep, *MODELLING_COLUMNS)


def split_side(key: str | Column, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> Column:
    """'test' or 'training' from a hash of the seed and a key.

    Every row with the same key lands on the same side whatever the
    partitioning, which keeps copies of a player (or a whole match) together.
    """
    bucket = F.pmod(hash_bucket(f"{seed}:", key), F.lit(10000))
    return F.when(bucket < int(round(test_fraction * 10000)), F.lit("test")).otherwise(F.lit("training"))


def fold_of(key: str | Column, seed: int = SEED, num_folds: int = NUM_FOLDS) -> Column:
    """Cross-validation fold from a hash of the key, in [0, num_folds)."""
    return F.pmod(hash_bucket(f"fold:{seed}:", key), F.lit(num_folds)).cast("int")


def with_split(rows: DataFrame, key: str = "Id", seed: int = SEED, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``side`` and ``fold`` columns from key hashes."""
    return rows.withColumn("side", split_side(key, seed)).withColumn("fold", fold_of(key, seed, num_folds))


def random_side(df: DataFrame, weights: tuple[float, float] = (TEST_FRACTION, 1 - TEST_FRACTION), seed: int = SEED) -> DataFrame:
    """Seeded random row split as one pass: a ``side`` column, 'test' first.

    Like ``randomSplit`` each row is placed independently by a seeded uniform
    draw; unlike it the assignment is one projection, so counting both sides
    needs a single scan.
    """
    total = float(sum(weights))
    cut = weights[0] / total
    return df.withColumn("side", F.when(F.rand(seed) < cut, F.lit("test")).otherwise(F.lit("training")))


def assembler(features: list[str] = FEATURES, output: str = "features", handle_invalid: str = "error") -> VectorAssembler:
    """Packs numeric columns, in order, into one vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid=handle_invalid)


def feature_arrays(df: DataFrame, features: list[str] = FEATURES, keep: list[str] = ("Id",)) -> DataFrame:
    """Feature vectors exposed as ``array<double>``, in feature order."""
    vectors = assembler(features, "_vec").transform(df)
    return vectors.select(*keep, vector_to_array("_vec").alias("features"), LABEL)
