"""The command-line runner finds jobs by name and writes their result."""

import os
import tempfile

import pytest

from zonecast.__main__ import find_job, main


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_runner_writes_the_job_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="zonecast-cli-"), "mix")
    main(["match_type_mix", small_dir, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["mode", "family", "perspective", "players", "matches", "share"]
    assert written.agg({"players": "sum"}).first()[0] == spark.read.parquet(os.path.join(small_dir, "player_stats.parquet")).count()
