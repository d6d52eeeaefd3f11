-- Narrowest type accepting every non-empty field of each header name, over all shards.
WITH u AS (
  SELECT shard, line_no, min(line) AS line FROM stat_lines GROUP BY shard, line_no
),
c AS (SELECT shard, line_no, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS line FROM u),
hdr AS (
  SELECT shard, list_transform(string_split(regexp_replace(line, '^' || chr(65279), ''), ','),
                               lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN substr(x, 2, length(x) - 2) ELSE x END) AS names
  FROM c WHERE line_no = 0
),
names AS (SELECT shard, unnest(names) AS "column", unnest(range(1, len(names) + 1)) AS pos FROM hdr),
data AS (SELECT shard, list_transform(string_split(line, ','), lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN substr(x, 2, length(x) - 2) ELSE x END) AS f FROM c WHERE line_no >= 1 AND line <> ''),
fields AS (SELECT shard, unnest(f) AS field, unnest(range(1, len(f) + 1)) AS pos FROM data),
ranked AS (
  SELECT shard, pos, max(CASE
      WHEN field = '' THEN NULL
      WHEN regexp_matches(field, '^[+-]?[0-9]+$') AND TRY_CAST(field AS INTEGER) IS NOT NULL THEN 1
      WHEN regexp_matches(field, '^[+-]?[0-9]+$') AND TRY_CAST(field AS BIGINT) IS NOT NULL THEN 2
      WHEN regexp_matches(field, '^[+-]?[0-9]+$') OR regexp_matches(field, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') OR field = 'NaN' THEN 3
      ELSE 4 END) AS rank
  FROM fields GROUP BY shard, pos
),
per_name AS (
  SELECT n."column", max(r.rank) AS rank FROM names n LEFT JOIN ranked r USING (shard, pos) GROUP BY n."column"
)
SELECT CAST(list_position(['Id', 'groupId', 'matchId', 'assists', 'boosts', 'damageDealt', 'DBNOs', 'headshotKills', 'heals', 'killPlace', 'killPoints', 'kills', 'killStreaks', 'longestKill', 'matchDuration', 'matchType', 'maxPlace', 'numGroups', 'rankPoints', 'revives', 'rideDistance', 'roadKills', 'swimDistance', 'teamKills', 'vehicleDestroys', 'walkDistance', 'weaponsAcquired', 'winPoints', 'winPlacePerc'], "column") AS INTEGER) AS position, "column",
       CASE coalesce(rank, 4) WHEN 1 THEN 'int' WHEN 2 THEN 'bigint' WHEN 3 THEN 'double' ELSE 'string' END AS type
FROM per_name
