-- Per match over distinct rows: players, shared kill places and kill/rank conflicts.
WITH d AS (
  SELECT DISTINCT Id, groupId, matchId, assists, boosts, damageDealt, DBNOs, headshotKills, heals, killPlace, killPoints, kills, killStreaks, longestKill, matchDuration, matchType, maxPlace, numGroups, rankPoints, revives, rideDistance, roadKills, swimDistance, teamKills, vehicleDestroys, walkDistance, weaponsAcquired, winPoints, winPlacePerc FROM player_stats
),
r AS (
  SELECT matchId, kills, killPlace FROM d
  WHERE kills IS NOT NULL AND NOT isnan(kills) AND killPlace IS NOT NULL AND NOT isnan(killPlace)
),
places AS (SELECT matchId, killPlace, count(*) AS n FROM r GROUP BY matchId, killPlace)
SELECT p.matchId, CAST(p.players AS BIGINT) AS players, CAST(p.duplicate_places AS BIGINT) AS duplicate_places,
       CAST((SELECT count(*) FROM r a WHERE a.matchId = p.matchId
              AND EXISTS (SELECT 1 FROM r b WHERE b.matchId = a.matchId AND b.kills > a.kills AND b.killPlace > a.killPlace)) AS BIGINT) AS conflicts
FROM (SELECT matchId, sum(n) AS players, sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS duplicate_places
      FROM places GROUP BY matchId) p
