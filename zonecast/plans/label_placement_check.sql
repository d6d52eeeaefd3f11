-- Per match: labels checked and those that are not a whole-place percentile.
WITH c AS (
  SELECT matchId, winPlacePerc AS y, maxPlace AS m, maxPlace - winPlacePerc * (maxPlace - 1) AS implied
  FROM player_stats
  WHERE winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc) AND maxPlace IS NOT NULL AND NOT isnan(maxPlace)
    AND maxPlace >= 1
)
SELECT matchId, count(*) AS checked,
       CAST(count_if(NOT CASE WHEN m = 1 THEN y = 0
                    ELSE abs(implied - round(implied)) <= 0.5 * (m - 1) * 0.0001 + 1e-9
                         AND round(implied) >= 1 AND round(implied) <= m END) AS BIGINT) AS inconsistent
FROM c GROUP BY matchId
