-- Exact repeated player rows collapsed, with the number of copies.
SELECT Id, matchId, kills, winPlacePerc, count(*) AS copies
FROM player_stats
GROUP BY Id, groupId, matchId, assists, boosts, damageDealt, DBNOs, headshotKills, heals, killPlace, killPoints, kills, killStreaks, longestKill, matchDuration, matchType, maxPlace, numGroups, rankPoints, revives, rideDistance, roadKills, swimDistance, teamKills, vehicleDestroys, walkDistance, weaponsAcquired, winPoints, winPlacePerc
