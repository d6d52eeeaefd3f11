-- Per match over distinct rows: players, groups, recorded counts, duration and label range.
WITH d AS (SELECT DISTINCT Id, groupId, matchId, assists, boosts, damageDealt, DBNOs, headshotKills, heals, killPlace, killPoints, kills, killStreaks, longestKill, matchDuration, matchType, maxPlace, numGroups, rankPoints, revives, rideDistance, roadKills, swimDistance, teamKills, vehicleDestroys, walkDistance, weaponsAcquired, winPoints, winPlacePerc FROM player_stats)
SELECT matchId, count(DISTINCT Id) AS players, count(DISTINCT groupId) AS groups,
       max(numGroups) FILTER (WHERE NOT isnan(numGroups)) AS num_groups,
       max(maxPlace) FILTER (WHERE NOT isnan(maxPlace)) AS max_place,
       max(matchDuration) FILTER (WHERE NOT isnan(matchDuration)) AS duration,
       count(DISTINCT matchDuration) AS durations,
       min(winPlacePerc) FILTER (WHERE NOT isnan(winPlacePerc)) AS label_min,
       max(winPlacePerc) FILTER (WHERE NOT isnan(winPlacePerc)) AS label_max
FROM d GROUP BY matchId
