-- First 20 player rows ordered by Id, then every other column ascending, nulls first.
SELECT CAST(row_number() OVER () AS INTEGER) AS rank, Id, matchId, kills, walkDistance, winPlacePerc
FROM (
  SELECT * FROM player_stats
  ORDER BY Id ASC NULLS FIRST, groupId ASC NULLS FIRST, matchId ASC NULLS FIRST, assists ASC NULLS FIRST,
    boosts ASC NULLS FIRST, damageDealt ASC NULLS FIRST, DBNOs ASC NULLS FIRST, headshotKills ASC NULLS FIRST,
    heals ASC NULLS FIRST, killPlace ASC NULLS FIRST, killPoints ASC NULLS FIRST, kills ASC NULLS FIRST,
    killStreaks ASC NULLS FIRST, longestKill ASC NULLS FIRST, matchDuration ASC NULLS FIRST,
    matchType ASC NULLS FIRST, maxPlace ASC NULLS FIRST, numGroups ASC NULLS FIRST, rankPoints ASC NULLS FIRST,
    revives ASC NULLS FIRST, rideDistance ASC NULLS FIRST, roadKills ASC NULLS FIRST, swimDistance ASC NULLS FIRST,
    teamKills ASC NULLS FIRST, vehicleDestroys ASC NULLS FIRST, walkDistance ASC NULLS FIRST,
    weaponsAcquired ASC NULLS FIRST, winPoints ASC NULLS FIRST, winPlacePerc ASC NULLS FIRST
  LIMIT 20
) t
