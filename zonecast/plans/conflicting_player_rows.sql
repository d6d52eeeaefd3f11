-- Players with two or more distinct rows and the columns whose values differ.
WITH d AS (SELECT DISTINCT Id, groupId, matchId, assists, boosts, damageDealt, DBNOs, headshotKills, heals, killPlace, killPoints, kills, killStreaks, longestKill, matchDuration, matchType, maxPlace, numGroups, rankPoints, revives, rideDistance, roadKills, swimDistance, teamKills, vehicleDestroys, walkDistance, weaponsAcquired, winPoints, winPlacePerc FROM player_stats)
SELECT Id, count(*) AS versions,
  list_filter([
    CASE WHEN count(DISTINCT groupId) + max(CASE WHEN groupId IS NULL THEN 1 ELSE 0 END) > 1 THEN 'groupId' END,
    CASE WHEN count(DISTINCT matchId) + max(CASE WHEN matchId IS NULL THEN 1 ELSE 0 END) > 1 THEN 'matchId' END,
    CASE WHEN count(DISTINCT assists) + max(CASE WHEN assists IS NULL THEN 1 ELSE 0 END) > 1 THEN 'assists' END,
    CASE WHEN count(DISTINCT boosts) + max(CASE WHEN boosts IS NULL THEN 1 ELSE 0 END) > 1 THEN 'boosts' END,
    CASE WHEN count(DISTINCT damageDealt) + max(CASE WHEN damageDealt IS NULL THEN 1 ELSE 0 END) > 1 THEN 'damageDealt' END,
    CASE WHEN count(DISTINCT DBNOs) + max(CASE WHEN DBNOs IS NULL THEN 1 ELSE 0 END) > 1 THEN 'DBNOs' END,
    CASE WHEN count(DISTINCT headshotKills) + max(CASE WHEN headshotKills IS NULL THEN 1 ELSE 0 END) > 1 THEN 'headshotKills' END,
    CASE WHEN count(DISTINCT heals) + max(CASE WHEN heals IS NULL THEN 1 ELSE 0 END) > 1 THEN 'heals' END,
    CASE WHEN count(DISTINCT killPlace) + max(CASE WHEN killPlace IS NULL THEN 1 ELSE 0 END) > 1 THEN 'killPlace' END,
    CASE WHEN count(DISTINCT killPoints) + max(CASE WHEN killPoints IS NULL THEN 1 ELSE 0 END) > 1 THEN 'killPoints' END,
    CASE WHEN count(DISTINCT kills) + max(CASE WHEN kills IS NULL THEN 1 ELSE 0 END) > 1 THEN 'kills' END,
    CASE WHEN count(DISTINCT killStreaks) + max(CASE WHEN killStreaks IS NULL THEN 1 ELSE 0 END) > 1 THEN 'killStreaks' END,
    CASE WHEN count(DISTINCT longestKill) + max(CASE WHEN longestKill IS NULL THEN 1 ELSE 0 END) > 1 THEN 'longestKill' END,
    CASE WHEN count(DISTINCT matchDuration) + max(CASE WHEN matchDuration IS NULL THEN 1 ELSE 0 END) > 1 THEN 'matchDuration' END,
    CASE WHEN count(DISTINCT matchType) + max(CASE WHEN matchType IS NULL THEN 1 ELSE 0 END) > 1 THEN 'matchType' END,
    CASE WHEN count(DISTINCT maxPlace) + max(CASE WHEN maxPlace IS NULL THEN 1 ELSE 0 END) > 1 THEN 'maxPlace' END,
    CASE WHEN count(DISTINCT numGroups) + max(CASE WHEN numGroups IS NULL THEN 1 ELSE 0 END) > 1 THEN 'numGroups' END,
    CASE WHEN count(DISTINCT rankPoints) + max(CASE WHEN rankPoints IS NULL THEN 1 ELSE 0 END) > 1 THEN 'rankPoints' END,
    CASE WHEN count(DISTINCT revives) + max(CASE WHEN revives IS NULL THEN 1 ELSE 0 END) > 1 THEN 'revives' END,
    CASE WHEN count(DISTINCT rideDistance) + max(CASE WHEN rideDistance IS NULL THEN 1 ELSE 0 END) > 1 THEN 'rideDistance' END,
    CASE WHEN count(DISTINCT roadKills) + max(CASE WHEN roadKills IS NULL THEN 1 ELSE 0 END) > 1 THEN 'roadKills' END,
    CASE WHEN count(DISTINCT swimDistance) + max(CASE WHEN swimDistance IS NULL THEN 1 ELSE 0 END) > 1 THEN 'swimDistance' END,
    CASE WHEN count(DISTINCT teamKills) + max(CASE WHEN teamKills IS NULL THEN 1 ELSE 0 END) > 1 THEN 'teamKills' END,
    CASE WHEN count(DISTINCT vehicleDestroys) + max(CASE WHEN vehicleDestroys IS NULL THEN 1 ELSE 0 END) > 1 THEN 'vehicleDestroys' END,
    CASE WHEN count(DISTINCT walkDistance) + max(CASE WHEN walkDistance IS NULL THEN 1 ELSE 0 END) > 1 THEN 'walkDistance' END,
    CASE WHEN count(DISTINCT weaponsAcquired) + max(CASE WHEN weaponsAcquired IS NULL THEN 1 ELSE 0 END) > 1 THEN 'weaponsAcquired' END,
    CASE WHEN count(DISTINCT winPoints) + max(CASE WHEN winPoints IS NULL THEN 1 ELSE 0 END) > 1 THEN 'winPoints' END,
    CASE WHEN count(DISTINCT winPlacePerc) + max(CASE WHEN winPlacePerc IS NULL THEN 1 ELSE 0 END) > 1 THEN 'winPlacePerc' END
  ], lambda x: x IS NOT NULL) AS differing
FROM d GROUP BY Id HAVING count(*) >= 2
