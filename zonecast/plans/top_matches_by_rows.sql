-- The ten matches with most rows, with their share of all rows.
WITH c AS (SELECT matchId, count(*) AS n FROM player_stats GROUP BY matchId)
SELECT CAST(row_number() OVER (ORDER BY n DESC, matchId) AS INTEGER) AS rank, matchId, n AS "rows",
       n / (SELECT sum(n) FROM c) AS share
FROM c ORDER BY n DESC, matchId LIMIT 10
