"""Reading tables and CSV files, naming views, previews and schema reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.schema import TRAINING_SCHEMA
from zonecast.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of a data folder, optionally under a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player table read under the declared 29-column training schema."""
    return read_table(spark, data_dir, "player_stats", TRAINING_SCHEMA)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType = TRAINING_SCHEMA,
    sep: str = ",",
    check_header: bool = False,
    null_value: str | None = None,
) -> DataFrame:
    """Scan delimited text with a header under a declared schema.

    Fields bind by position; values that do not parse become null rather than
    failing the job. With ``check_header`` the header names must match the
    schema instead of being ignored. ``null_value`` names the text that means
    null, when the files tell null apart from empty text.
    """
    options = {"nullValue": null_value} if null_value is not None else {}
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        sep=sep,
        mode="PERMISSIVE",
        enforceSchema=not check_header,
        **options,
    )


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",", text_columns: Sequence[str] = ()) -> DataFrame:
    """Scan delimited text, names from the header and types inferred from the data.

    ``text_columns`` stay text even if all their values look like numbers.

    Inference costs an extra pass over the input; prefer the typed read when the
    layout is known.
    """
    found = spark.read.csv(path, header=True, inferSchema=True, sep=sep)
    if not text_columns:
        return found
    fields = [T.StructField(f.name, T.StringType() if f.name in text_columns else f.dataType) for f in found.schema]
    return spark.read.csv(path, schema=T.StructType(fields), header=True, sep=sep)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a table for SQL, replacing any earlier definition."""
    df.createOrReplaceTempView(name)
    return df


def drop_view(spark: SparkSession, name: str) -> bool:
    """Remove a named view; no error when it does not exist."""
    return spark.catalog.dropTempView(name)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def run_sql(spark: SparkSession, text: str, **args) -> DataFrame:
    """Run SQL over the registered views, with optional named parameters."""
    return spark.sql(text, args=args or None)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """A bounded, ordered preview with a 1-based rank.

    Ordering is ascending with nulls first on every key. ``orderBy`` followed by
    ``limit`` plans as a top-k (no full sort of the input).
    """
    keys = [F.col(c).asc_nulls_first() for c in (order_by or df.columns)]
    top = df.orderBy(*keys).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*keys)).cast("int"))
    out = ["rank"] + (columns or df.columns)
    return ranked.select(*out)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Columns and Spark simple type names in table order, positions from 1."""
    rows = [(i + 1, name, kind) for i, (name, kind) in enumerate(df.dtypes)]
    return spark.createDataFrame(rows, "position int, column string, type string")
