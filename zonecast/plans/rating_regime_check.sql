-- Per match: rows under each rating regime and whether both regimes occur.
WITH r AS (
  SELECT matchId,
         CASE WHEN rankPoints IS NULL OR isnan(rankPoints) THEN 'missing'
              WHEN rankPoints = -1 THEN 'points' ELSE 'rank' END AS regime
  FROM player_stats
)
SELECT matchId, count(*) AS "rows",
       CAST(count_if(regime = 'rank') AS BIGINT) AS rank_rows,
       CAST(count_if(regime = 'points') AS BIGINT) AS points_rows,
       CAST(count_if(regime = 'missing') AS BIGINT) AS missing_rows,
       count_if(regime = 'rank') > 0 AND count_if(regime = 'points') > 0 AS mixed
FROM r GROUP BY matchId
