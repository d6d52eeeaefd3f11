-- Groups per canonical mode and size over distinct rows, with an oversize flag.
WITH d AS (SELECT DISTINCT Id, groupId, matchId, assists, boosts, damageDealt, DBNOs, headshotKills, heals, killPlace, killPoints, kills, killStreaks, longestKill, matchDuration, matchType, maxPlace, numGroups, rankPoints, revives, rideDistance, roadKills, swimDistance, teamKills, vehicleDestroys, walkDistance, weaponsAcquired, winPoints, winPlacePerc FROM player_stats),
g AS (
  SELECT d.groupId, count(DISTINCT d.Id) AS size, min(coalesce(m.matchType, 'unknown')) AS mode
  FROM d LEFT JOIN match_modes m ON lower(regexp_replace(d.matchType, '^\s+|\s+$', '', 'g')) = m.matchType
  GROUP BY d.groupId
)
SELECT g.mode, g.size, count(*) AS groups, coalesce(any_value(g.size > m.team_size), false) AS over_size
FROM g LEFT JOIN match_modes m ON g.mode = m.matchType
GROUP BY g.mode, g.size
