"""CSV reads, views and previews."""

import os
import tempfile

from zonecast.sources.tables import (
    drop_view,
    preview,
    read_csv_inferred,
    read_csv_typed,
    read_view,
    register_view,
    schema_report,
)
from pyspark.sql import types as T


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="zonecast-csv-")
    path = os.path.join(folder, "part.csv")
    with open(path, "w") as f:
        f.write(text)
    return folder


SCHEMA = T.StructType([T.StructField("Id", T.StringType()), T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType())])


def test_typed_read_turns_bad_values_and_short_rows_into_nulls(spark):
    # Deliberately corrupted text, made up for this test.
    folder = _write("Id,a,b\np1,1.5,2\np2,oops,3\np3,4\n")
    rows = {r["Id"]: (r["a"], r["b"]) for r in read_csv_typed(spark, folder, SCHEMA).collect()}
    assert rows == {"p1": (1.5, 2.0), "p2": (None, 3.0), "p3": (4.0, None)}


def test_typed_read_binds_by_position_and_inferred_read_by_name(spark):
    folder = _write("Id,b,a\np1,1,2\n")
    typed = read_csv_typed(spark, folder, SCHEMA).first()
    assert (typed["a"], typed["b"]) == (1.0, 2.0)
    inferred = read_csv_inferred(spark, folder).first()
    assert (inferred["a"], inferred["b"]) == (2, 1)


def test_views_replace_and_drop_without_error(spark):
    register_view(spark.range(3), "zc_view")
    register_view(spark.range(5), "zc_view")
    assert read_view(spark, "zc_view").count() == 5
    assert drop_view(spark, "zc_view") is True
    assert drop_view(spark, "zc_view") is False


def test_preview_orders_with_nulls_first_and_ranks(spark):
    df = spark.createDataFrame([("b", 1.0), (None, 2.0), ("a", None), ("a", 0.5)], "k string, v double")
    rows = preview(df, 3, ["k", "v"]).collect()
    assert [(r["rank"], r["k"], r["v"]) for r in rows] == [(1, None, 2.0), (2, "a", None), (3, "a", 0.5)]


def test_schema_report_lists_simple_type_names(spark):
    df = spark.createDataFrame([("x", 1, 2.0)], "s string, i int, d double")
    assert [tuple(r) for r in schema_report(spark, df).collect()] == [(1, "s", "string"), (2, "i", "int"), (3, "d", "double")]


def test_player_table_round_trips_through_typed_csv(spark, small_dir):
    from zonecast.schema import TRAINING_SCHEMA
    from zonecast.sources.tables import read_players

    players = read_players(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="zonecast-roundtrip-") + "/csv"
    (
        players.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\\N")
        .csv(folder)
    )
    back = read_csv_typed(spark, folder, TRAINING_SCHEMA, null_value="\\N")
    assert back.schema == TRAINING_SCHEMA
    assert back.exceptAll(players).count() == 0 and players.exceptAll(back).count() == 0
