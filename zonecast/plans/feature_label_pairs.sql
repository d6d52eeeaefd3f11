-- Six candidate features paired with the label, one row per input row and candidate.
WITH s AS (
  SELECT walkDistance, killPlace, matchDuration, maxPlace, numGroups, teamKills, winPlacePerc FROM player_stats
)
SELECT feature, value, winPlacePerc
FROM s
UNPIVOT INCLUDE NULLS (value FOR feature IN (walkDistance, killPlace, matchDuration, maxPlace, numGroups, teamKills))
