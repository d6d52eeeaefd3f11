-- The exact best single split of the training rows over the 16 features (a depth-one tree).
WITH tr AS (
  SELECT * FROM player_stats
  WHERE assists IS NOT NULL AND NOT isnan(assists)
    AND boosts IS NOT NULL AND NOT isnan(boosts)
    AND damageDealt IS NOT NULL AND NOT isnan(damageDealt)
    AND DBNOs IS NOT NULL AND NOT isnan(DBNOs)
    AND headshotKills IS NOT NULL AND NOT isnan(headshotKills)
    AND heals IS NOT NULL AND NOT isnan(heals)
    AND killPlace IS NOT NULL AND NOT isnan(killPlace)
    AND kills IS NOT NULL AND NOT isnan(kills)
    AND killStreaks IS NOT NULL AND NOT isnan(killStreaks)
    AND revives IS NOT NULL AND NOT isnan(revives)
    AND rideDistance IS NOT NULL AND NOT isnan(rideDistance)
    AND roadKills IS NOT NULL AND NOT isnan(roadKills)
    AND swimDistance IS NOT NULL AND NOT isnan(swimDistance)
    AND vehicleDestroys IS NOT NULL AND NOT isnan(vehicleDestroys)
    AND walkDistance IS NOT NULL AND NOT isnan(walkDistance)
    AND weaponsAcquired IS NOT NULL AND NOT isnan(weaponsAcquired)
    AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
    AND CAST('0x' || substr(md5('20583761:' || Id), 1, 8) AS BIGINT) % 10000 >= 1500
),
p AS (
  SELECT 0 AS f, 'assists' AS feature, assists AS v, winPlacePerc AS y FROM tr
  UNION ALL
  SELECT 1 AS f, 'boosts' AS feature, boosts AS v, winPlacePerc AS y FROM tr
  UNION ALL
  SELECT 2 AS f, 'damageDealt' AS feature, damageDealt AS v, winPlacePerc AS y FROM tr
  UNION ALL
  SELECT 3 AS f, 'DBNOs' AS feature, DBNOs AS v, winPlacePerc AS y FROM tr
  UNION ALL
  SELECT 4 AS f, 'headshotKills' AS feature, headshotKills AS v, winPlacePerc AS y FROM tr
  UNION ALL
  SELECT 5 AS f, 'heals' AS feature, heals AS v, winPlacePerc AS y FROM tr
  UNION ALL
  SELECT 6 AS f, 'killPlace' AS feature, killPlace AS v, winPlacePerc AS y FROM tr
  UNION ALL
  SELECT 7 AS f, 'kills' AS feature, kills AS v, winPlacePerc AS y FROM tr
  UNION ALL
  SELECT 8 AS f, 'killStreaks' AS feature, killStreaks AS v, winPlacePerc AS y FROM tr
  UNION ALL
  SELECT 9 AS f, 'revives' AS feature, revives AS v, winPlacePerc AS y FROM tr
  UNION ALL
  SELECT 10 AS f, 'rideDistance' AS feature, rideDistance AS v, winPlacePerc AS y FROM tr
  UNION ALL
  SELECT 11 AS f, 'roadKills' AS feature, roadKills AS v, winPlacePerc AS y FROM tr
  UNION ALL
  SELECT 12 AS f, 'swimDistance' AS feature, swimDistance AS v, winPlacePerc AS y FROM tr
  UNION ALL
  SELECT 13 AS f, 'vehicleDestroys' AS feature, vehicleDestroys AS v, winPlacePerc AS y FROM tr
  UNION ALL
  SELECT 14 AS f, 'walkDistance' AS feature, walkDistance AS v, winPlacePerc AS y FROM tr
  UNION ALL
  SELECT 15 AS f, 'weaponsAcquired' AS feature, weaponsAcquired AS v, winPlacePerc AS y FROM tr
),
cells AS (SELECT f, any_value(feature) AS feature, v, count(*) AS n, sum(y) AS sy, sum(y * y) AS syy FROM p GROUP BY f, v),
cum AS (
  SELECT f, feature, v, lead(v) OVER (PARTITION BY f ORDER BY v) AS next_v,
         sum(n) OVER w AS ln, sum(sy) OVER w AS lsy, sum(syy) OVER w AS lsyy,
         sum(n) OVER (PARTITION BY f) AS tn, sum(sy) OVER (PARTITION BY f) AS tsy, sum(syy) OVER (PARTITION BY f) AS tsyy
  FROM cells
  WINDOW w AS (PARTITION BY f ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
cand AS (
  SELECT f, feature, (v + next_v) / 2 AS threshold,
         (tsyy - tsy * tsy / tn) - (lsyy - lsy * lsy / ln) - ((tsyy - lsyy) - (tsy - lsy) * (tsy - lsy) / (tn - ln)) AS gain,
         CAST(ln AS BIGINT) AS left_rows, CAST(tn - ln AS BIGINT) AS right_rows,
         lsy / ln AS left_mean, (tsy - lsy) / (tn - ln) AS right_mean
  FROM cum WHERE next_v IS NOT NULL
),
best AS (SELECT * FROM cand ORDER BY gain DESC, f, threshold LIMIT 1)
SELECT feature, threshold, gain, left_rows, right_rows, left_mean, right_mean
FROM (SELECT 1 AS k) one LEFT JOIN best ON true
