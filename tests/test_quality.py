"""Data-quality operators against brute force on small tables."""


import numpy as np

from zonecast.operators import quality
from zonecast.plans.profile import validate_player_rows
from zonecast.schema import TRAINING_COLUMNS, TRAINING_SCHEMA


def _player(**values):
    row = {c: 1.0 for c in TRAINING_COLUMNS}
    row.update(Id="p", groupId="g", matchId="m", killPoints="0", matchType="solo", winPlacePerc=0.5)
    row.update(values)
    return tuple(row[c] for c in TRAINING_COLUMNS)


def test_kill_rank_conflicts_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(60):
        m = f"m{i % 3}"
        rows.append(_player(Id=f"p{i}", matchId=m, kills=float(rng.integers(0, 4)), killPlace=float(rng.integers(1, 15))))
    df = spark.createDataFrame(rows, TRAINING_SCHEMA)
    got = {r["matchId"]: (r["players"], r["duplicate_places"], r["conflicts"]) for r in quality.kill_rank(df).collect()}
    for m in ("m0", "m1", "m2"):
        ps = [(r[TRAINING_COLUMNS.index("kills")], r[TRAINING_COLUMNS.index("killPlace")]) for r in rows if r[2] == m]
        places = [p for _, p in ps]
        dup = sum(1 for p in places if places.count(p) > 1)
        conflicts = sum(1 for k, p in ps if any(k2 > k and p2 > p for k2, p2 in ps))
        assert got[m] == (len(ps), dup, conflicts)


def test_conflicts_treat_null_against_value_as_different_and_nan_as_equal(spark):
    rows = [
        _player(Id="a", kills=1.0, damageDealt=float("nan")),
        _player(Id="a", kills=2.0, damageDealt=float("nan")),
        _player(Id="b", heals=None),
        _player(Id="b", heals=1.0),
        _player(Id="c"),
        _player(Id="c"),
    ]
    out = {r["Id"]: (r["versions"], r["differing"]) for r in quality.conflicting_rows(spark.createDataFrame(rows, TRAINING_SCHEMA)).collect()}
    assert out == {"a": (2, ["kills"]), "b": (2, ["heals"])}


def test_validation_rules_ignore_missing_values_except_the_label(spark):
    rows = [
        _player(Id="ok"),
        _player(Id="nolabel", winPlacePerc=float("nan")),
        _player(Id="neg", rideDistance=-1.0, kills=1.5),
        _player(Id="hs", headshotKills=3.0, kills=2.0, killStreaks=None, numGroups=5.0, maxPlace=4.0, killPlace=0.0),
        _player(Id="nan_counts", kills=float("nan"), headshotKills=9.0),
    ]
    df = spark.createDataFrame(rows, TRAINING_SCHEMA)
    out = {r["Id"]: r["failed"] for r in df.select("Id", quality.validation_failures(df).alias("failed")).collect()}
    assert out["ok"] == [] and out["nan_counts"] == []
    assert out["nolabel"] == ["label_present"]
    assert out["neg"] == ["non_negative", "whole_counts"]
    assert out["hs"] == ["headshots_le_kills", "groups_le_maxplace", "killplace_positive"]


def test_killpoints_forms(spark):
    # Made-up rating texts, including junk, for this test.
    texts = [None, " ", "12", " 12\t", "12.0", "N/A", "x" * 41, "1e5", "12,5"]
    rows = [_player(Id=f"p{i}", killPoints=t) for i, t in enumerate(texts)]
    out = {r["form"]: r["rows"] for r in quality.text_forms(spark.createDataFrame(rows, TRAINING_SCHEMA)).collect()}
    assert out == {"null": 1, "empty": 1, "integer": 1, "padded_integer": 1, "decimal": 1, "marker": 1, "long": 1, "other": 2}


def test_distinct_rows_count_copies(spark):
    rows = [_player(Id="a", damageDealt=float("nan"))] * 3 + [_player(Id="b", heals=None)] * 2 + [_player(Id="c")]
    out = {r["Id"]: r["copies"] for r in quality.distinct_rows(spark.createDataFrame(rows, TRAINING_SCHEMA)).collect()}
    assert out == {"a": 3, "b": 2, "c": 1}


def test_modes_normalise_case_and_blanks(spark):
    modes = spark.createDataFrame([("solo", "solo", "tpp", 1, True)], "matchType string, family string, perspective string, team_size int, standard boolean")
    rows = [_player(Id=str(i), matchType=t) for i, t in enumerate([" SOLO\t", "Solo", "weird", None])]
    out = {r["mode"]: r["players"] for r in quality.mode_mix(spark.createDataFrame(rows, TRAINING_SCHEMA), modes).collect()}
    assert out == {"solo": 2, "unknown": 2}


def test_label_placement_accepts_whole_places_only(spark):
    rows = [_player(Id=str(i), matchId="m", maxPlace=5.0, winPlacePerc=y) for i, y in enumerate([1.0, 0.75, 0.5, 0.6])]
    rows.append(_player(Id="solo", matchId="one", maxPlace=1.0, winPlacePerc=0.0))
    out = {r["matchId"]: (r["checked"], r["inconsistent"]) for r in quality.label_placement(spark.createDataFrame(rows, TRAINING_SCHEMA)).collect()}
    assert out == {"m": (4, 1), "one": (1, 0)}


def test_rating_sentinels(spark):
    rows = [
        _player(Id="a", killPoints=" 1203.0 ", rankPoints=-1.0, winPoints=1500.0),
        _player(Id="b", killPoints="0", rankPoints=1400.0, winPoints=0.0),
        _player(Id="c", killPoints="NA", rankPoints=None, winPoints=0.0),
    ]
    out = {r["Id"]: (r["kill_points"], r["rank_points"], r["win_points"]) for r in quality.rating_sentinels(spark.createDataFrame(rows, TRAINING_SCHEMA)).collect()}
    assert out == {"a": (1203.0, None, 1500.0), "b": (None, 1400.0, None), "c": (None, None, 0.0)}


def test_group_labels_disagree(spark):
    rows = [_player(Id=f"p{i}", groupId="g1", winPlacePerc=y) for i, y in enumerate([0.5, 0.25, 0.5, None])]
    rows += [_player(Id="q", groupId="g2", winPlacePerc=0.5)]
    out = [tuple(r) for r in quality.group_label_disagreement(spark.createDataFrame(rows, TRAINING_SCHEMA)).collect()]
    assert out == [("g1", "m", 4, [0.25, 0.5])]


def test_top_by_rows_breaks_ties_by_key(spark):
    rows = [_player(Id=f"{m}{i}", matchId=m) for m, n in [("b", 2), ("a", 2), ("c", 3)] for i in range(n)]
    out = [tuple(r) for r in quality.top_by_rows(spark.createDataFrame(rows, TRAINING_SCHEMA), n=2).collect()]
    assert out == [(1, "c", 3, 3 / 7), (2, "a", 2, 2 / 7)]


def test_text_forms_see_line_breaks(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("\n",), ("1.5",)], "killPoints string")
    assert {r["form"]: r["rows"] for r in quality.text_forms(rows).collect()} == {"integer": 1, "padded_integer": 1, "empty": 1, "decimal": 1}


def test_rating_regimes_flag_mixed_matches(spark):
    rows = [
        _player(Id="a", matchId="m1", rankPoints=-1.0),
        _player(Id="b", matchId="m1", rankPoints=1500.0),
        _player(Id="c", matchId="m2", rankPoints=-1.0),
        _player(Id="d", matchId="m2", rankPoints=None),
        _player(Id="e", matchId="m3", rankPoints=1400.0),
    ]
    out = {r["matchId"]: tuple(r)[1:] for r in quality.rating_regimes(spark.createDataFrame(rows, TRAINING_SCHEMA)).collect()}
    assert out == {"m1": (2, 1, 1, 0, True), "m2": (2, 0, 1, 1, False), "m3": (1, 1, 0, 0, False)}


def test_validation_keeps_no_copy_of_the_table(spark, tmp_path, monkeypatch):
    rows = [_player(Id="good", winPlacePerc=0.5), _player(Id="bad", winPlacePerc=2.0)]
    spark.createDataFrame(rows, TRAINING_SCHEMA).write.parquet(f"{tmp_path}/player_stats.parquet")
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda rows, *level: kept.append(rows) or rows)
    assert [tuple(r) for r in validate_player_rows(spark, str(tmp_path)).collect()] == [("bad", ["label_range"])]
    assert not kept
