"""Parsing and checking raw uploaded lines."""

from datetime import datetime

from zonecast.schema import TRAINING_COLUMNS
from zonecast.sources.lines import (
    classify_lines,
    header_mismatches,
    infer_column_types,
    parse_training_lines,
)

HEADER = ",".join(TRAINING_COLUMNS)
GOOD = "0123456789abcd,0123456789abce,0123456789abcf," + ",".join(["1"] * 7) + ",1200," + ",".join(["2"] * 4) + ',"squad",' + ",".join(["3"] * 12) + ",0.5"


def _lines(spark, rows):
    t = datetime(2026, 5, 1, 12, 0, 0)
    return spark.createDataFrame(
        [(u, s, n, t, line) for u, s, n, line in rows], "upload_id bigint, shard string, line_no bigint, received_at timestamp, line string"
    )


def test_good_line_parses_with_quotes_removed_and_cr_dropped(spark):
    assert len(GOOD.split(",")) == 29
    df = _lines(spark, [(1, "s", 0, HEADER), (1, "s", 1, GOOD + "\r"), (2, "s", 1, GOOD + "\r")])
    rows = parse_training_lines(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["matchType"] == "squad" and r["winPlacePerc"] == 0.5 and r["killPoints"] == "1200"


def test_bad_fields_become_null_and_nan_stays_nan(spark):
    # Deliberately corrupted lines, made up for this test.
    fields = GOOD.split(",")
    junk = list(fields)
    junk[3], junk[4], junk[5] = "err", "NaN", "12..5"
    short = ",".join(fields[:5])
    long = GOOD + ",extra,fields"
    df = _lines(spark, [(1, "s", 1, ",".join(junk)), (1, "s", 2, short), (1, "s", 3, long), (1, "s", 4, "")])
    rows = {r["line_no"]: r for r in parse_training_lines(df).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["assists"] is None and rows[1]["boosts"] != rows[1]["boosts"] and rows[1]["damageDealt"] is None
    assert rows[2]["assists"] == 1.0 and rows[2]["winPlacePerc"] is None
    assert rows[3]["winPlacePerc"] == 0.5
    reasons = {r["line_no"]: r["reason"] for r in classify_lines(df).collect()}
    assert reasons == {1: "bad_number", 2: "field_count", 3: "field_count", 4: "empty"}


def test_bad_id_is_reported_after_number_checks(spark):
    bad = "NOTHEX," + GOOD.split(",", 1)[1]
    reasons = {r["line_no"]: r["reason"] for r in classify_lines(_lines(spark, [(1, "s", 1, bad), (1, "s", 2, GOOD)])).collect()}
    assert reasons == {1: "bad_id", 2: None}


def test_header_mismatch_handles_bom_and_swaps(spark):
    swapped = list(TRAINING_COLUMNS)
    i, j = swapped.index("rideDistance"), swapped.index("swimDistance")
    swapped[i], swapped[j] = swapped[j], swapped[i]
    df = _lines(spark, [(1, "ok", 0, "\ufeff" + HEADER + "\r"), (2, "bad", 0, ",".join(swapped))])
    rows = [tuple(r) for r in header_mismatches(df).collect()]
    assert rows == [("bad", i + 1, ["rideDistance", "swimDistance"])]


def test_inferred_types_are_the_narrowest_accepting_every_field(spark):
    fields = GOOD.split(",")
    big = list(fields)
    big[3] = "9999999999"
    dec = list(fields)
    dec[4] = "1.5"
    txt = list(fields)
    txt[5] = "n/a"
    df = _lines(spark, [(1, "s", 0, HEADER), (1, "s", 1, ",".join(big)), (1, "s", 2, ",".join(dec)), (1, "s", 3, ",".join(txt))])
    types = {r["column"]: (r["position"], r["type"]) for r in infer_column_types(df).collect()}
    assert types["assists"] == (4, "bigint")
    assert types["boosts"] == (5, "double")
    assert types["damageDealt"] == (6, "string")
    assert types["DBNOs"] == (7, "int")
    assert types["Id"] == (1, "string")
