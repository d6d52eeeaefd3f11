"""Sources: Parquet tables, CSV text, raw uploaded lines, views and previews."""

from zonecast.sources.tables import (
    drop_view,
    preview,
    read_csv_inferred,
    read_csv_typed,
    read_players,
    read_table,
    read_view,
    register_view,
    run_sql,
    schema_report,
)

__all__ = [
    "drop_view",
    "preview",
    "read_csv_inferred",
    "read_csv_typed",
    "read_players",
    "read_table",
    "read_view",
    "register_view",
    "run_sql",
    "schema_report",
]
