"""The key-based player merge: latest version wins, merges are idempotent and safe to stop."""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from zonecast.operators.merge import PlayerTable
from zonecast.schema import TRAINING_COLUMNS, TRAINING_SCHEMA


def _player(**values):
    row = {c: 1.0 for c in TRAINING_COLUMNS}
    row.update(Id="p", groupId="g", matchId="m", killPoints="0", matchType="solo", winPlacePerc=0.5)
    row.update(values)
    return tuple(row[c] for c in TRAINING_COLUMNS)


def _incoming(spark, rows):
    schema = "received_at timestamp, upload_id bigint, line_no bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in TRAINING_SCHEMA.fields
    )
    return spark.createDataFrame([(t, u, n) + p for t, u, n, p in rows], schema)


def _folder():
    return tempfile.mkdtemp(prefix="zonecast-merge-") + "/t"


def test_latest_line_replaces_and_replays_change_nothing(spark):
    base = spark.createDataFrame([_player(Id="a", kills=1.0), _player(Id="a", kills=1.0), _player(Id="a", kills=2.0), _player(Id="b")], TRAINING_SCHEMA)
    table = PlayerTable.create(spark, _folder(), base, buckets=4)
    t1, t2 = datetime(2026, 5, 1, 10), datetime(2026, 5, 2, 10)
    newer = _incoming(spark, [(t2, 7, 3, _player(Id="a", kills=9.0)), (t1, 8, 1, _player(Id="a", kills=5.0)), (t1, 1, 1, _player(Id="c", kills=4.0))])
    table.merge(newer)
    first = sorted(tuple(r) for r in table.read_training_columns().collect())
    older = _incoming(spark, [(t1, 3, 2, _player(Id="a", kills=3.0))])
    table.merge(older)
    table.merge(newer)
    table.merge(newer.limit(0))
    second = sorted(tuple(r) for r in table.read_training_columns().collect())
    assert first == second
    kills = {r["Id"]: r["kills"] for r in table.read().select("Id", "kills").collect()}
    assert kills == {"a": 9.0, "b": 1.0, "c": 4.0}
    assert table.read().where(F.col("Id") == "a").count() == 1


def test_a_newer_line_for_other_players_leaves_conflicting_rows(spark):
    rows = [_player(Id="a", kills=1.0), _player(Id="a", kills=2.0), _player(Id="b")]
    table = PlayerTable.create(spark, _folder(), spark.createDataFrame(rows, TRAINING_SCHEMA), buckets=1)
    table.merge(_incoming(spark, [(datetime(2026, 5, 1), 1, 1, _player(Id="b", kills=7.0))]))
    assert sorted((r.Id, r.kills) for r in table.read().collect()) == [("a", 1.0), ("a", 2.0), ("b", 7.0)]


def test_a_table_starts_after_one_shuffle(spark, monkeypatch):
    plans, write = [], PlayerTable._write

    def watched(table, rows, mode):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(table, rows, mode)

    monkeypatch.setattr(PlayerTable, "_write", watched)
    rows = [_player(Id="a"), _player(Id="a"), _player(Id="b")]
    for files in (1, 3):
        table = PlayerTable.create(spark, _folder(), spark.createDataFrame(rows, TRAINING_SCHEMA), buckets=2, files_per_bucket=files)
        assert sorted(r.Id for r in table.read().collect()) == ["a", "b"]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1, 1]


def test_spreading_a_bucket_over_files_keeps_the_same_rows(spark):
    rows = [_player(Id=f"p{i}", kills=float(i)) for i in range(40)]
    base = spark.createDataFrame(rows, TRAINING_SCHEMA)
    one = PlayerTable.create(spark, _folder(), base, buckets=2)
    many = PlayerTable.create(spark, _folder(), base, buckets=2, files_per_bucket=4)
    t = datetime(2026, 5, 3, 10)
    incoming = _incoming(spark, [(t, 1, 1, _player(Id="p3", kills=99.0))])
    one.merge(incoming)
    many.merge(incoming)
    assert sorted(map(tuple, one.read_training_columns().collect())) == sorted(map(tuple, many.read_training_columns().collect()))
    assert many.read().inputFiles() and len(many.read().inputFiles()) > len(one.read().inputFiles())


@pytest.mark.parametrize("step", ["_write", "_switch"])
def test_a_stopped_merge_loses_nothing_and_can_be_replayed(spark, monkeypatch, step):
    """The merge stops after it wrote some of its buckets, or before it switches to them."""
    path = _folder()
    PlayerTable.create(spark, path, spark.createDataFrame([_player(Id=f"p{i}") for i in range(20)], TRAINING_SCHEMA), buckets=4)

    def offer(kills):
        return _incoming(spark, [(datetime(2026, 5, int(kills)), 1, i, _player(Id=f"p{i}", kills=kills)) for i in range(21)])

    PlayerTable(spark, path, buckets=4).merge(offer(2.0))
    write = PlayerTable._write

    def stop(self, *args):
        if step == "_write":
            write(self, args[0].where("bucket < 2"), args[1])
        raise RuntimeError("the job was stopped")

    for _ in range(2):
        with monkeypatch.context() as stopped, pytest.raises(RuntimeError, match="stopped"):
            stopped.setattr(PlayerTable, step, stop)
            PlayerTable(spark, path, buckets=4).merge(offer(3.0))
        reopened = PlayerTable(spark, path, buckets=4).read()
        assert reopened.where("kills = 2").count() == reopened.count() == 21
    PlayerTable(spark, path, buckets=4).merge(offer(3.0))
    again = PlayerTable(spark, path, buckets=4).read()
    assert again.where("kills = 3").count() == again.count() == 21


def test_a_merge_writes_only_the_buckets_it_touches(spark):
    table = PlayerTable.create(spark, _folder(), spark.createDataFrame([_player(Id=f"p{i}") for i in range(60)], TRAINING_SCHEMA), buckets=8)
    before = {f.split("/rows/")[1] for f in table.read().inputFiles()}
    table.merge(_incoming(spark, [(datetime(2026, 5, 1), 1, 1, _player(Id="p3", kills=7.0))]))
    after = {f.split("/rows/")[1] for f in table.read().inputFiles()}
    assert before <= after and len(after - before) == 1 and table.read().count() == 60
