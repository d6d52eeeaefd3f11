"""Reusable Column expressions. All are built-in Spark SQL functions, so they
stay inside whole-stage code generation."""

from zonecast.functions.columns import (
    DECIMAL_PATTERN,
    canonical_mode,
    hash_bucket,
    is_present,
    parse_double,
    strip_blanks,
)

__all__ = [
    "DECIMAL_PATTERN",
    "canonical_mode",
    "hash_bucket",
    "is_present",
    "parse_double",
    "strip_blanks",
]
