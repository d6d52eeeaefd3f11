"""Structured Streaming: restartable ingest, arrival windows, scoring, upsert."""

from zonecast.streaming.lines import (
    arrival_window_counts,
    ingest_lines,
    line_stream,
    read_arrival_windows,
    score_lines,
    upsert_lines,
)

__all__ = [
    "arrival_window_counts",
    "ingest_lines",
    "line_stream",
    "read_arrival_windows",
    "score_lines",
    "upsert_lines",
]
