-- Shards whose header does not name the declared columns in declared order.
WITH h AS (
  SELECT shard, min(line) AS line FROM stat_lines WHERE line_no = 0 GROUP BY shard
),
n AS (
  SELECT shard, string_split(regexp_replace(CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END, '^' || chr(65279), ''), ',') AS names, ['Id', 'groupId', 'matchId', 'assists', 'boosts', 'damageDealt', 'DBNOs', 'headshotKills', 'heals', 'killPlace', 'killPoints', 'kills', 'killStreaks', 'longestKill', 'matchDuration', 'matchType', 'maxPlace', 'numGroups', 'rankPoints', 'revives', 'rideDistance', 'roadKills', 'swimDistance', 'teamKills', 'vehicleDestroys', 'walkDistance', 'weaponsAcquired', 'winPoints', 'winPlacePerc'] AS declared FROM h
),
d AS (
  SELECT shard, names, declared,
         list_min(list_filter(range(1, greatest(len(names), 29) + 1),
                              lambda i: names[i] IS DISTINCT FROM declared[i])) AS first_position
  FROM n
)
SELECT shard, CAST(first_position AS INTEGER) AS first_position,
       list_filter(declared, lambda x, i: list_position(names, x) IS NOT NULL AND list_position(names, x) <> i) AS moved
FROM d WHERE first_position IS NOT NULL
