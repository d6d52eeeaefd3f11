"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["player_stats", "scoring_players", "stat_lines", "match_modes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


def _key(v):
    """Sort key: floats rounded coarsely, NaN and None ordered first."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (2, round(v, 6))
    if isinstance(v, tuple):
        return (3, tuple(_key(x) for x in v))
    return (4, str(v))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_rows_match(got_rows, want_rows, rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    """Same multiset of rows, doubles compared with a tolerance."""
    got = sorted((tuple(_plain(v) for v in r) for r in got_rows), key=lambda r: tuple(_key(v) for v in r))
    want = sorted((tuple(_plain(v) for v in r) for r in want_rows), key=lambda r: tuple(_key(v) for v in r))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, rel, abs_tol), f"row {g} != expected {w}"


# DuckDB result types and the Spark types they stand for.
DUCK_TO_SPARK = {
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "BOOLEAN": "boolean",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    """Same columns and types, and the same multiset of rows as the DuckDB statement."""
    relation = con.sql(sql)
    want_types = [DUCK_TO_SPARK.get(str(t), str(t)) for t in relation.types]
    got_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    assert got_types == want_types, (got_types, want_types)
    cursor = con.execute(sql)
    cols = [d[0] for d in cursor.description]
    want = cursor.fetchall()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert_rows_match([tuple(r) for r in spark_df.collect()], want, rel, abs_tol)
