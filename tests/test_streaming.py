"""Streaming jobs over a small landing folder, with a stop and a restart."""

import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from zonecast.schema import TRAINING_COLUMNS
from zonecast.sources.lines import parse_training_lines
from zonecast.streaming import lines as S

HEADER = ",".join(TRAINING_COLUMNS)


def _line(i: int) -> str:
    fields = [f"{i:014x}", "0123456789abce", "0123456789abcf"] + ["1"] * 7 + ["1200"] + ["2"] * 4 + ["squad"] + ["3"] * 12 + [f"0.{i % 10}"]
    return ",".join(fields)


def _batch(spark, rows):
    return spark.createDataFrame(rows, "upload_id bigint, shard string, line_no bigint, received_at timestamp, line string")


def test_ingest_survives_restart_without_duplicates(spark):
    root = tempfile.mkdtemp(prefix="zonecast-stream-")
    t0 = datetime(2026, 5, 1, 12)
    first = [(1, "s", 0, t0, HEADER)] + [(1, "s", n, t0 + timedelta(seconds=n), _line(n) + "\r") for n in range(1, 6)]
    later = [(2, "s", n, t0 + timedelta(days=1, seconds=n), _line(n) + "\r") for n in range(1, 6)]
    later += [(1, "s", n, t0 + timedelta(hours=3, seconds=n), _line(n)) for n in range(6, 9)]
    _batch(spark, first).write.parquet(f"{root}/landing/chunk=000")
    S.ingest_lines(S.line_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ck")
    _batch(spark, later).write.parquet(f"{root}/landing/chunk=001")
    S.ingest_lines(S.line_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ck")
    got = spark.read.parquet(f"{root}/out")
    assert got.count() == 8
    assert got.groupBy("shard", "line_no").count().where("count > 1").count() == 0
    batch = parse_training_lines(_batch(spark, first + later)).select("shard", "line_no", "Id", "winPlacePerc")
    assert sorted(map(tuple, got.select("shard", "line_no", "Id", "winPlacePerc").collect())) == sorted(map(tuple, batch.collect()))
    early = got.where(F.col("line_no") == 1).first()["received_at"]
    assert early == t0 + timedelta(seconds=1)


def test_arrival_windows_count_rows_lines_and_uploads(spark):
    root = tempfile.mkdtemp(prefix="zonecast-windows-")
    t0 = datetime(2026, 5, 1, 12)
    rows = [(1, "s", 1, t0, "x"), (1, "s", 1, t0, "x"), (2, "s", 1, t0 + timedelta(minutes=5), "x"), (1, "s", 2, t0 + timedelta(hours=1), "y")]
    late = [(3, "t", 1, t0 + timedelta(minutes=30), "z")]
    _batch(spark, rows).write.parquet(f"{root}/landing/chunk=000")
    S.arrival_window_counts(S.line_stream(spark, f"{root}/landing"), f"{root}/parts", f"{root}/ck")
    _batch(spark, late).write.parquet(f"{root}/landing/chunk=001")
    S.arrival_window_counts(S.line_stream(spark, f"{root}/landing"), f"{root}/parts", f"{root}/ck")
    out = {r["window_start"]: (r["rows"], r["distinct_lines"], r["uploads"]) for r in S.read_arrival_windows(spark, f"{root}/parts").collect()}
    assert out == {t0: (4, 2, 3), t0 + timedelta(hours=1): (1, 1, 1)}


def test_failure_within_a_batch_ends_with_the_right_table(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="zonecast-stream-")
    t0 = datetime(2026, 5, 1, 12)
    rows = [[(k, "s", n, t0 + timedelta(days=k, seconds=n), _line(n)) for n in range(1, 4 + k)] for k in range(3)]
    for k, part in enumerate(rows):
        _batch(spark, part).write.parquet(f"{root}/landing/chunk={k:03d}")
    real, calls = S.parse_declared, []

    def failing(lines, keep):
        calls.append(1)
        if len(calls) == 2:
            real(lines, keep=keep).write.parquet(f"{root}/out/batch=1")
            raise RuntimeError("made-up failure after a partial write")
        return real(lines, keep=keep)

    monkeypatch.setattr(S, "parse_declared", failing)
    with pytest.raises(Exception, match="made-up failure"):
        S.ingest_lines(S.line_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ck")
    S.ingest_lines(S.line_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ck")
    got = spark.read.parquet(f"{root}/out")
    want = parse_training_lines(_batch(spark, sum(rows, [])))
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
