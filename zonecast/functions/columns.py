"""Column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Fourteen lower-case hexadecimal characters: the shape of every id.
ID_PATTERN = r"^[0-9a-f]{14}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: str | Column) -> Column:
    """True when a numeric value is neither null nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def present_or_null(c: str | Column) -> Column:
    """The value itself when present, else null (NaN becomes null)."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def strip_blanks(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+\z", "")


def parse_double(c: str | Column) -> Column:
    """Read text as a double without ever failing.

    Empty text is null, 'NaN' is NaN, a plain decimal number is its value and
    anything else is null.
    """
    c = col_of(c)
    return (
        F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
        .when(c == F.lit("NaN"), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def hash_bucket(prefix: str, c: str | Column) -> Column:
    """First 8 hex digits of the MD5 of ``prefix || c`` as an unsigned integer.

    Deterministic across engines and partitionings, so a split or a fold
    assignment based on it never depends on how the data is laid out.
    """
    digest = F.md5(F.concat(F.lit(prefix), col_of(c).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def canonical_mode(match_type: str | Column) -> Column:
    """Raw game-mode text trimmed of white space and lower-cased."""
    return F.lower(strip_blanks(match_type))

