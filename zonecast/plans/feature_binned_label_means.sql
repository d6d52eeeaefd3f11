-- Mean label per equal-width bin of each candidate feature.
WITH p AS (
  SELECT 'assists' AS feature, assists AS x, winPlacePerc AS y FROM player_stats
  WHERE assists IS NOT NULL AND NOT isnan(assists) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'boosts' AS feature, boosts AS x, winPlacePerc AS y FROM player_stats
  WHERE boosts IS NOT NULL AND NOT isnan(boosts) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'damageDealt' AS feature, damageDealt AS x, winPlacePerc AS y FROM player_stats
  WHERE damageDealt IS NOT NULL AND NOT isnan(damageDealt) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'DBNOs' AS feature, DBNOs AS x, winPlacePerc AS y FROM player_stats
  WHERE DBNOs IS NOT NULL AND NOT isnan(DBNOs) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'headshotKills' AS feature, headshotKills AS x, winPlacePerc AS y FROM player_stats
  WHERE headshotKills IS NOT NULL AND NOT isnan(headshotKills) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'heals' AS feature, heals AS x, winPlacePerc AS y FROM player_stats
  WHERE heals IS NOT NULL AND NOT isnan(heals) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'killPlace' AS feature, killPlace AS x, winPlacePerc AS y FROM player_stats
  WHERE killPlace IS NOT NULL AND NOT isnan(killPlace) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'kills' AS feature, kills AS x, winPlacePerc AS y FROM player_stats
  WHERE kills IS NOT NULL AND NOT isnan(kills) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'killStreaks' AS feature, killStreaks AS x, winPlacePerc AS y FROM player_stats
  WHERE killStreaks IS NOT NULL AND NOT isnan(killStreaks) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'revives' AS feature, revives AS x, winPlacePerc AS y FROM player_stats
  WHERE revives IS NOT NULL AND NOT isnan(revives) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'rideDistance' AS feature, rideDistance AS x, winPlacePerc AS y FROM player_stats
  WHERE rideDistance IS NOT NULL AND NOT isnan(rideDistance) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'roadKills' AS feature, roadKills AS x, winPlacePerc AS y FROM player_stats
  WHERE roadKills IS NOT NULL AND NOT isnan(roadKills) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'swimDistance' AS feature, swimDistance AS x, winPlacePerc AS y FROM player_stats
  WHERE swimDistance IS NOT NULL AND NOT isnan(swimDistance) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'vehicleDestroys' AS feature, vehicleDestroys AS x, winPlacePerc AS y FROM player_stats
  WHERE vehicleDestroys IS NOT NULL AND NOT isnan(vehicleDestroys) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'walkDistance' AS feature, walkDistance AS x, winPlacePerc AS y FROM player_stats
  WHERE walkDistance IS NOT NULL AND NOT isnan(walkDistance) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'weaponsAcquired' AS feature, weaponsAcquired AS x, winPlacePerc AS y FROM player_stats
  WHERE weaponsAcquired IS NOT NULL AND NOT isnan(weaponsAcquired) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'matchDuration' AS feature, matchDuration AS x, winPlacePerc AS y FROM player_stats
  WHERE matchDuration IS NOT NULL AND NOT isnan(matchDuration) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'maxPlace' AS feature, maxPlace AS x, winPlacePerc AS y FROM player_stats
  WHERE maxPlace IS NOT NULL AND NOT isnan(maxPlace) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'numGroups' AS feature, numGroups AS x, winPlacePerc AS y FROM player_stats
  WHERE numGroups IS NOT NULL AND NOT isnan(numGroups) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'teamKills' AS feature, teamKills AS x, winPlacePerc AS y FROM player_stats
  WHERE teamKills IS NOT NULL AND NOT isnan(teamKills) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
),
b AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM p GROUP BY feature),
t AS (
  SELECT p.feature, y, lo, hi,
         CASE WHEN hi = lo THEN 1 WHEN x = hi THEN 10
              ELSE CAST(floor(10.0 * (x - lo) / (hi - lo)) AS INTEGER) + 1 END AS bin
  FROM p JOIN b USING (feature)
)
SELECT feature, bin, any_value(lo) + (bin - 1) * (any_value(hi) - any_value(lo)) / 10.0 AS bin_low,
       count(*) AS "rows", avg(y) AS mean_label
FROM t GROUP BY feature, bin
