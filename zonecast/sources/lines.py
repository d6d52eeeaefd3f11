"""Raw uploaded CSV lines: cleaning, declared-schema parsing, checks, inference.

An uploaded shard arrives as rows of ``(upload_id, shard, line_no,
received_at, line)``; line 0 is the header. Parsing happens entirely in Spark
SQL expressions (split, regex, try_cast) on the executors and never fails on a
malformed field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.columns import DECIMAL_PATTERN, ID_PATTERN, parse_double
from zonecast.schema import ID_COLUMNS, TRAINING_COLUMNS, TRAINING_FIELDS

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUM_FIELDS = len(TRAINING_COLUMNS)


def drop_carriage_return(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(c, r"\r\z", "")


def drop_byte_order_mark(c: Column) -> Column:
    return F.regexp_replace(c, "^\ufeff", "")


def unquote(c: Column) -> Column:
    """A field wrapped in double quotes loses them."""
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def split_fields(line: Column, strip_quotes: bool = True) -> Column:
    """Split a line on commas (keeping empty trailing fields)."""
    parts = F.split(line, ",", -1)
    return F.transform(parts, unquote) if strip_quotes else parts


def unique_data_lines(lines: DataFrame) -> DataFrame:
    """One copy of each data line per (shard, line_no), trailing CR dropped.

    Re-sent copies carry identical text, so the aggregate only needs the text
    and the earliest arrival. It is a hash aggregate with a map-side partial
    step, so a shard landing many times does not concentrate in one task.
    """
    return (
        lines.where(F.col("line_no") >= 1)
        .groupBy("shard", "line_no")
        .agg(F.min("line").alias("line"), F.min("received_at").alias("received_at"))
        .withColumn("line", drop_carriage_return(F.col("line")))
    )


def typed_fields(fields: Column) -> list[Column]:
    """The 29 declared columns bound by position from a field array."""
    out = []
    for i, (name, kind) in enumerate(TRAINING_FIELDS):
        f = F.get(fields, i)
        if kind == "string":
            value = F.when(f != F.lit(""), f)
        else:
            value = parse_double(f)
        out.append(value.alias(name))
    return out


def parse_declared(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse text lines under the declared training schema.

    Missing trailing fields are null, extra fields are ignored, string fields
    keep their text (empty becomes null) and double fields go through
    :func:`parse_double`. ``keep`` lists input columns carried through.
    """
    keep = keep if keep is not None else ["shard", "line_no"]
    with_fields = lines.withColumn("_fields", split_fields(F.col("line")))
    return with_fields.select(*keep, *typed_fields(F.col("_fields")))


def parse_training_lines(lines: DataFrame) -> DataFrame:
    """Batch ingest: one typed row per distinct (shard, line_no) data line."""
    data = unique_data_lines(lines).where(F.col("line") != F.lit(""))
    return parse_declared(data)


def quarantine_reason(line: Column, fields: Column) -> Column:
    """Why a cleaned data line with these fields does not parse cleanly; null for clean lines."""
    bad_number = F.exists(
        F.array(*[F.get(fields, i) for i, (_, kind) in enumerate(TRAINING_FIELDS) if kind == "double"]),
        lambda f: (f != F.lit("")) & ~f.rlike(DECIMAL_PATTERN) & (f != F.lit("NaN")),
    )
    bad_id = F.exists(
        F.array(*[F.get(fields, i) for i in range(len(ID_COLUMNS))]),
        lambda f: ~f.rlike(ID_PATTERN),
    )
    return (
        F.when(line == F.lit(""), F.lit("empty"))
        .when(F.size(fields) != NUM_FIELDS, F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
        .when(bad_id, F.lit("bad_id"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Unique data lines with a ``reason`` column (null when clean)."""
    split = unique_data_lines(lines).withColumn("_fields", split_fields(F.col("line")))
    return split.withColumn("reason", quarantine_reason(F.col("line"), F.col("_fields"))).drop("_fields")


def well_formed_lines(lines: DataFrame) -> DataFrame:
    """The data lines, all copies included, that no reason sets aside."""
    line = drop_carriage_return(F.col("line"))
    return lines.where((F.col("line_no") >= 1) & quarantine_reason(line, split_fields(line)).isNull())


def incoming_player_lines(lines: DataFrame) -> DataFrame:
    """Every copy of every well-formed player line, typed, with its arrival keys.

    Well-formed means exactly 29 fields and an Id of 14 lower-case hex
    characters. Copies are kept: callers pick the latest per Id.
    """
    cleaned = lines.where(F.col("line_no") >= 1).withColumn("line", drop_carriage_return(F.col("line")))
    fields = split_fields(F.col("line"))
    return (
        cleaned.withColumn("_fields", fields)
        .where((F.size("_fields") == NUM_FIELDS) & F.get(F.col("_fields"), 0).rlike(ID_PATTERN))
        .select("received_at", "upload_id", "line_no", *typed_fields(F.col("_fields")))
    )


def shard_headers(lines: DataFrame, strip_quotes: bool = False) -> DataFrame:
    """Header names per shard: line 0 with BOM and trailing CR removed."""
    header = (
        lines.where(F.col("line_no") == 0)
        .groupBy("shard")
        .agg(F.min("line").alias("line"))
        .withColumn("line", drop_byte_order_mark(drop_carriage_return(F.col("line"))))
    )
    return header.select("shard", split_fields(F.col("line"), strip_quotes).alias("names"))


def header_mismatches(lines: DataFrame) -> DataFrame:
    """Shards whose header does not name the declared columns in order."""
    declared = F.array(*[F.lit(c) for c in TRAINING_COLUMNS])
    names = F.col("names")
    width = F.greatest(F.size(names), F.lit(NUM_FIELDS))
    first_diff = F.array_min(
        F.filter(
            F.sequence(F.lit(1), width),
            lambda i: ~F.get(names, i - 1).eqNullSafe(F.get(declared, i - 1)),
        )
    )
    moved = F.filter(
        declared,
        lambda name, i: (F.array_position(names, name) > 0) & (F.array_position(names, name) != i + 1),
    )
    return (
        shard_headers(lines)
        .select("shard", first_diff.cast("int").alias("first_position"), moved.alias("moved"))
        .where(F.col("first_position").isNotNull())
    )


def field_type_rank(f: Column) -> Column:
    """Narrowest type accepting a field: 1 int, 2 bigint, 3 double, 4 string.

    Empty fields accept every type and give null.
    """
    is_integer = f.rlike(INTEGER_PATTERN)
    return (
        F.when(f == F.lit(""), F.lit(None).cast("int"))
        .when(is_integer & f.try_cast("int").isNotNull(), F.lit(1))
        .when(is_integer & f.try_cast("bigint").isNotNull(), F.lit(2))
        .when(is_integer | f.rlike(DECIMAL_PATTERN) | (f == F.lit("NaN")), F.lit(3))
        .otherwise(F.lit(4))
    )


TYPE_NAMES = {1: "int", 2: "bigint", 3: "double", 4: "string"}


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer a type per header name over all shards, as a CSV inference read does.

    The per-field work is aggregated to one row per (shard, position) before
    header names are joined in, so the join only sees small aggregates.
    """
    data = unique_data_lines(lines).where(F.col("line") != F.lit(""))
    per_position = (
        data.select("shard", F.posexplode(split_fields(F.col("line"))).alias("pos", "field"))
        .groupBy("shard", "pos")
        .agg(F.max(field_type_rank(F.col("field"))).alias("rank"))
    )
    names = shard_headers(lines, strip_quotes=True).select(
        "shard", F.posexplode("names").alias("pos", "column")
    )
    ranks = names.join(per_position, ["shard", "pos"], "left").groupBy("column").agg(F.max("rank").alias("rank"))
    type_name = F.element_at(
        F.create_map(*[x for k, v in TYPE_NAMES.items() for x in (F.lit(k), F.lit(v))]),
        F.coalesce(F.col("rank"), F.lit(4)),
    )
    declared = F.array(*[F.lit(c) for c in TRAINING_COLUMNS])
    position = F.array_position(declared, F.col("column")).cast("int")
    return ranks.select(
        F.when(position > 0, position).alias("position"), "column", type_name.alias("type")
    )
