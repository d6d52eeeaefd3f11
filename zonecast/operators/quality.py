"""Data-quality audits and profiles of the player table.

Per-match and per-group work is expressed as aggregations with a map-side
partial step (never as collecting a whole match into one task), because one
event match can hold a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.columns import DECIMAL_PATTERN, canonical_mode, is_present, strip_blanks
from zonecast.schema import COUNT_COLUMNS, DISTANCE_COLUMNS, LABEL, TRAINING_COLUMNS


def distinct_rows(players: DataFrame, columns: Sequence[str] = TRAINING_COLUMNS) -> DataFrame:
    """Exact repeated rows collapsed, with ``copies``.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    return players.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def conflicting_rows(players: DataFrame, key: str = "Id", columns: Sequence[str] = TRAINING_COLUMNS) -> DataFrame:
    """Keys with two or more distinct rows and the columns that differ.

    A column differs when its min and max disagree (NaN compares equal to
    NaN) or when it is null in some but not all of the key's rows.
    """
    distinct = players.select(*columns).distinct()
    others = [c for c in columns if c != key]
    aggs = [F.count(F.lit(1)).alias("versions")]
    for i, c in enumerate(others):
        aggs += [
            F.min(c).alias(f"lo_{i}"),
            F.max(c).alias(f"hi_{i}"),
            F.count_if(F.col(c).isNull()).alias(f"nl_{i}"),
        ]
    grouped = distinct.groupBy(key).agg(*aggs).where(F.col("versions") >= 2)
    flags = []
    for i, c in enumerate(others):
        differs = ~F.col(f"lo_{i}").eqNullSafe(F.col(f"hi_{i}")) | (
            (F.col(f"nl_{i}") > 0) & (F.col(f"nl_{i}") < F.col("versions"))
        )
        flags.append(F.when(differs, F.lit(c)))
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return grouped.select(key, "versions", differing.alias("differing"))


def with_mode(players: DataFrame, modes: DataFrame, column: str = "matchType", unknown: str = "unknown") -> DataFrame:
    """Add mode, family, perspective, team_size from the mode dimension.

    The raw text is trimmed and lower-cased; rows with no match get mode
    'unknown'. Spark broadcasts the dimension if its size in bytes allows.
    """
    dim = modes.select(F.col("matchType").alias("_mode"), "family", "perspective", "team_size")
    joined = players.withColumn("_mode", canonical_mode(column)).join(dim, "_mode", "left")
    return joined.withColumn(
        "mode", F.when(F.col("family").isNotNull(), F.col("_mode")).otherwise(F.lit(unknown))
    ).drop("_mode")


def mode_mix(players: DataFrame, modes: DataFrame) -> DataFrame:
    """Players (rows), distinct matches and share of rows per canonical mode."""
    per_mode = with_mode(players, modes).groupBy("mode").agg(
        F.first("family", ignorenulls=True).alias("family"),
        F.first("perspective", ignorenulls=True).alias("perspective"),
        F.count(F.lit(1)).alias("players"),
        F.countDistinct("matchId").alias("matches"),
    )
    total = F.sum("players").over(Window.partitionBy())
    return per_mode.select("mode", "family", "perspective", "players", "matches", (F.col("players") / total).alias("share"))


def validation_failures(players: DataFrame) -> Column:
    """Array of broken rule names per row, in rule order (empty when clean).

    A null or NaN value breaks no rule except 'label_present'.
    """
    def ok(*cols: str) -> Column:
        cond = F.lit(True)
        for c in cols:
            cond = cond & is_present(c)
        return cond

    def fails(cond: Column, *cols: str) -> Column:
        return ok(*cols) & ~cond

    y = F.col(LABEL)
    rules = [
        ("label_present", ~is_present(LABEL)),
        ("label_range", fails((y >= 0) & (y <= 1), LABEL)),
        (
            "non_negative",
            F.exists(
                F.array(*[F.col(c) for c in COUNT_COLUMNS + ["damageDealt"] + DISTANCE_COLUMNS]),
                lambda v: v.isNotNull() & ~F.isnan(v) & (v < 0),
            ),
        ),
        (
            "whole_counts",
            F.exists(
                F.array(*[F.col(c) for c in COUNT_COLUMNS]),
                lambda v: v.isNotNull() & ~F.isnan(v) & (v != F.floor(v)),
            ),
        ),
        ("headshots_le_kills", fails(F.col("headshotKills") <= F.col("kills"), "headshotKills", "kills")),
        ("streak_le_kills", fails(F.col("killStreaks") <= F.col("kills"), "killStreaks", "kills")),
        ("groups_le_maxplace", fails(F.col("numGroups") <= F.col("maxPlace"), "numGroups", "maxPlace")),
        ("killplace_positive", fails(F.col("killPlace") >= 1, "killPlace")),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())


def killpoints_form(c: Column) -> Column:
    """The first text form that describes a kill-rating value."""
    trimmed = strip_blanks(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(r"^\s*\z"), F.lit("empty"))
        .when(c.rlike(r"^[0-9]+\z"), F.lit("integer"))
        .when(c.rlike(r"^\s*[0-9]+\s*\z"), F.lit("padded_integer"))
        .when(
            trimmed.rlike(DECIMAL_PATTERN) & trimmed.rlike(r"\.[0-9]"),
            F.lit("decimal"),
        )
        .when(F.lower(trimmed).isin("na", "n/a", "null", "none"), F.lit("marker"))
        .when(F.length(c) > 40, F.lit("long"))
        .otherwise(F.lit("other"))
    )


def text_forms(players: DataFrame, column: str = "killPoints") -> DataFrame:
    c = F.col(column)
    return (
        players.select(killpoints_form(c).alias("form"), F.coalesce(F.length(c), F.lit(0)).alias("_len"))
        .groupBy("form")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("_len").cast("int").alias("max_length"))
    )


def rating_sentinels(players: DataFrame) -> DataFrame:
    """Rating columns with their missing-value markers turned into nulls."""
    text = strip_blanks(F.col("killPoints"))
    kill = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    rank = F.col("rankPoints")
    rank_set = is_present(rank) & (rank != -1)
    return players.select(
        "Id",
        F.when(rank_set & (kill == 0), F.lit(None).cast("double")).otherwise(kill).alias("kill_points"),
        F.when(rank != -1, rank).alias("rank_points"),
        F.when(rank_set & (F.col("winPoints") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("winPoints"))
        .alias("win_points"),
    )


def group_label_disagreement(players: DataFrame) -> DataFrame:
    """Groups whose members carry two or more distinct labels.

    Labels are first reduced to distinct (group, label) pairs, so the
    collected arrays hold only distinct values.
    """
    labels = (
        players.where(is_present(LABEL))
        .select("groupId", LABEL)
        .distinct()
        .groupBy("groupId")
        .agg(F.array_sort(F.collect_list(LABEL)).alias("labels"))
        .where(F.size("labels") >= 2)
    )
    members = players.groupBy("groupId").agg(F.min("matchId").alias("matchId"), F.countDistinct("Id").alias("players"))
    return labels.join(members, "groupId").select("groupId", "matchId", "players", "labels")


def label_placement(players: DataFrame) -> DataFrame:
    """Per match: labels checked and those not a whole-place percentile."""
    y, m = F.col(LABEL), F.col("maxPlace")
    implied = m - y * (m - 1)
    nearest = F.round(implied)
    tol = F.lit(0.5) * (m - 1) * F.lit(0.0001) + F.lit(1e-9)
    consistent = F.when(m == 1, y == 0).otherwise(
        (F.abs(implied - nearest) <= tol) & (nearest >= 1) & (nearest <= m)
    )
    checkable = is_present(LABEL) & is_present("maxPlace") & (m >= 1)
    return (
        players.where(checkable)
        .groupBy("matchId")
        .agg(F.count(F.lit(1)).alias("checked"), F.count_if(~consistent).alias("inconsistent"))
    )


def kill_rank(players: DataFrame) -> DataFrame:
    """Per match: ranked players, shared kill places and kill/rank conflicts.

    A row conflicts when another row of its match has more kills and a worse
    (larger) killPlace. Rows are reduced to (match, kills, killPlace) cells;
    the only window runs over distinct kill counts of one match, which stay
    few even for the largest match.
    """
    base = (
        players.select(*TRAINING_COLUMNS)
        .distinct()
        .where(is_present("kills") & is_present("killPlace"))
        .select("matchId", "kills", "killPlace")
    )
    cells = base.groupBy("matchId", "kills", "killPlace").agg(F.count(F.lit(1)).alias("n"))
    by_place = cells.groupBy("matchId", "killPlace").agg(F.sum("n").alias("n"))
    place_stats = by_place.groupBy("matchId").agg(
        F.sum("n").alias("players"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))).alias("duplicate_places"),
    )
    levels = cells.groupBy("matchId", "kills").agg(F.max("killPlace").alias("worst"))
    higher = Window.partitionBy("matchId").orderBy(F.col("kills").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("worst_above", F.max("worst").over(higher)).drop("worst")
    conflicts = (
        cells.join(levels, ["matchId", "kills"])
        .groupBy("matchId")
        .agg(F.sum(F.when(F.col("worst_above") > F.col("killPlace"), F.col("n")).otherwise(F.lit(0))).alias("conflicts"))
    )
    return place_stats.join(conflicts, "matchId").select(
        "matchId",
        F.col("players").cast("bigint"),
        F.col("duplicate_places").cast("bigint"),
        F.col("conflicts").cast("bigint"),
    )


def match_summary(players: DataFrame) -> DataFrame:
    """Per match over distinct rows: players, groups, recorded counts, duration, label range."""
    distinct = players.select(*TRAINING_COLUMNS).distinct()
    valid_label = F.when(is_present(LABEL), F.col(LABEL))
    return distinct.groupBy("matchId").agg(
        F.countDistinct("Id").alias("players"),
        F.countDistinct("groupId").alias("groups"),
        F.max(F.when(~F.isnan("numGroups"), F.col("numGroups"))).alias("num_groups"),
        F.max(F.when(~F.isnan("maxPlace"), F.col("maxPlace"))).alias("max_place"),
        F.max(F.when(~F.isnan("matchDuration"), F.col("matchDuration"))).alias("duration"),
        F.countDistinct("matchDuration").alias("durations"),
        F.min(valid_label).alias("label_min"),
        F.max(valid_label).alias("label_max"),
    )


def top_by_rows(players: DataFrame, key: str = "matchId", n: int = 10) -> DataFrame:
    """The n keys with most rows (ties by key), with share of all rows.

    orderBy + limit plans as a top-k; the total is a one-row aggregate.
    """
    counts = players.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_total"))
    top = counts.orderBy(F.col("rows").desc(), F.col(key).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(key).asc())).cast("int")
    return top.crossJoin(F.broadcast(total)).select(
        rank.alias("rank"), key, "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def group_sizes(players: DataFrame, modes: DataFrame) -> DataFrame:
    """Groups per (mode, size) over distinct rows, with an oversize flag."""
    distinct = players.select(*TRAINING_COLUMNS).distinct()
    groups = (
        with_mode(distinct, modes)
        .groupBy("groupId")
        .agg(F.countDistinct("Id").alias("size"), F.min("mode").alias("mode"))
    )
    team = modes.select(F.col("matchType").alias("mode"), "team_size")
    return (
        groups.join(team, "mode", "left")
        .groupBy("mode", "size")
        .agg(
            F.count(F.lit(1)).alias("groups"),
            F.first(F.coalesce(F.col("size") > F.col("team_size"), F.lit(False))).alias("over_size"),
        )
    )


def label_buckets(players: DataFrame, modes: DataFrame, buckets: int = 10) -> DataFrame:
    """Rows per family and equal-width label bucket (label in [0, 1])."""
    y = F.col(LABEL)
    in_range = is_present(LABEL) & (y >= 0) & (y <= 1)
    bucket = F.when(y == 1, F.lit(buckets)).otherwise(F.floor(F.lit(float(buckets)) * y).cast("int") + 1)
    return (
        with_mode(players.where(in_range), modes, unknown="unknown")
        .withColumn("family", F.coalesce("family", F.lit("unknown")))
        .groupBy("family", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def rating_regimes(players: DataFrame) -> DataFrame:
    """Per match: rows under each rating regime and whether the match mixes them.

    A row is in the 'rank' regime when rankPoints is set (not -1), in the
    'points' regime when rankPoints is -1 (kill and win points carry the
    rating), and 'missing' when rankPoints is null or NaN. A match is
    expected to use one regime; mixed matches break the sentinel rules.
    """
    rank = F.col("rankPoints")
    regime_rank = is_present(rank) & (rank != -1)
    regime_points = is_present(rank) & (rank == -1)
    return (
        players.groupBy("matchId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(regime_rank).alias("rank_rows"),
            F.count_if(regime_points).alias("points_rows"),
            F.count_if(~is_present(rank)).alias("missing_rows"),
        )
        .withColumn("mixed", (F.col("rank_rows") > 0) & (F.col("points_rows") > 0))
    )
