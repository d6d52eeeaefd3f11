"""Forecast of the final standings of new matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators import models as M
from zonecast.operators.running import running_totals
from zonecast.plans import ridge
from zonecast.plans.common import output_folder, scoring_players
from zonecast.plans.scoring import match_places, nearest_place
from zonecast.schema import FEATURES, LABEL, PREDICTION

# Scores beyond this come from absurd statistics and rank alike.
LARGEST_SCORE = 1e9


def team_scores(scored: DataFrame) -> DataFrame:
    """Players and mean score of each team, every player counted once.

    ``scored`` has matchId, groupId, Id, complete and the prediction. Players with all
    features decide; the others only count where a team has no such player. Sums are
    exact decimals, so equal teams tie in every run.
    """
    bounded = F.greatest(F.least(PREDICTION, F.lit(LARGEST_SCORE)), F.lit(-LARGEST_SCORE)).cast("decimal(26,14)")
    players = scored.groupBy("matchId", "groupId", "Id").agg(F.max(F.struct("complete", bounded.alias("score"))).alias("best"))
    mean = lambda scores: (F.sum(scores).cast("double") / F.count(scores))
    return players.groupBy("matchId", "groupId").agg(
        F.count("Id").alias("players"),
        F.coalesce(mean(F.when(F.col("best.complete"), F.col("best.score"))), mean(F.col("best.score"))).alias("score"),
    )


def placed_teams(teams: DataFrame, places: DataFrame, folder: str) -> DataFrame:
    """Give every team of a match a place of its own, best score first, ties by groupId.

    The finishing percentile follows from the place and is moved to the nearest value
    that the match can have. A match may have any number of teams.
    """
    ordered = teams.withColumn("behind", -F.col("score")).withColumn("one", F.lit(1))
    ranked = running_totals(ordered, ["matchId"], ["behind", "groupId"], "one", folder)
    ranked = ranked.withColumn("place", (F.col("before") + 1).cast("int"))
    share = F.when(F.col("total") > 1, (F.col("total") - F.col("place")) / (F.col("total") - 1)).otherwise(F.lit(1.0))
    return ranked.join(places, "matchId", "left").select(
        "matchId", "groupId", "players", "score", "place", nearest_place(share, F.col("max_place")).alias(LABEL)
    )


def match_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected final standings of every new match, one row per team.

    Teams are ranked by the mean ridge score of their players. A missing feature
    takes its mean over the training rows, so that no team is left out.
    """
    new = scoring_players(spark, data_dir)
    usual = dict(zip(FEATURES, M.column_means(ridge.train_rows(spark, data_dir)).tolist()))
    known = {c: F.coalesce(F.abs(F.col(c).cast("double")) < float("inf"), F.lit(False)) for c in FEATURES}
    filled = new.select(
        "matchId", "groupId", "Id", F.array_min(F.array(*known.values())).alias("complete"),
        *[F.when(known[c], F.col(c).cast("double")).otherwise(F.lit(usual[c])).alias(c) for c in FEATURES],
    )
    scored = M.predict(ridge.ridge_model(spark, data_dir), filled, keep=["matchId", "groupId", "Id", "complete"])
    return placed_teams(team_scores(scored), match_places(new), output_folder(spark, "standings"))
