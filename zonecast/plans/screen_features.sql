-- Pearson correlation of each candidate with the label, weak flag and rank.
WITH c AS (
  SELECT 'assists' AS feature, count(*) AS n,
         CASE WHEN var_pop(assists) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(assists, winPlacePerc) END AS corr
  FROM player_stats
  WHERE assists IS NOT NULL AND NOT isnan(assists) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'boosts' AS feature, count(*) AS n,
         CASE WHEN var_pop(boosts) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(boosts, winPlacePerc) END AS corr
  FROM player_stats
  WHERE boosts IS NOT NULL AND NOT isnan(boosts) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'damageDealt' AS feature, count(*) AS n,
         CASE WHEN var_pop(damageDealt) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(damageDealt, winPlacePerc) END AS corr
  FROM player_stats
  WHERE damageDealt IS NOT NULL AND NOT isnan(damageDealt) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'DBNOs' AS feature, count(*) AS n,
         CASE WHEN var_pop(DBNOs) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(DBNOs, winPlacePerc) END AS corr
  FROM player_stats
  WHERE DBNOs IS NOT NULL AND NOT isnan(DBNOs) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'headshotKills' AS feature, count(*) AS n,
         CASE WHEN var_pop(headshotKills) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(headshotKills, winPlacePerc) END AS corr
  FROM player_stats
  WHERE headshotKills IS NOT NULL AND NOT isnan(headshotKills) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'heals' AS feature, count(*) AS n,
         CASE WHEN var_pop(heals) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(heals, winPlacePerc) END AS corr
  FROM player_stats
  WHERE heals IS NOT NULL AND NOT isnan(heals) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'killPlace' AS feature, count(*) AS n,
         CASE WHEN var_pop(killPlace) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(killPlace, winPlacePerc) END AS corr
  FROM player_stats
  WHERE killPlace IS NOT NULL AND NOT isnan(killPlace) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'kills' AS feature, count(*) AS n,
         CASE WHEN var_pop(kills) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(kills, winPlacePerc) END AS corr
  FROM player_stats
  WHERE kills IS NOT NULL AND NOT isnan(kills) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'killStreaks' AS feature, count(*) AS n,
         CASE WHEN var_pop(killStreaks) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(killStreaks, winPlacePerc) END AS corr
  FROM player_stats
  WHERE killStreaks IS NOT NULL AND NOT isnan(killStreaks) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'revives' AS feature, count(*) AS n,
         CASE WHEN var_pop(revives) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(revives, winPlacePerc) END AS corr
  FROM player_stats
  WHERE revives IS NOT NULL AND NOT isnan(revives) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'rideDistance' AS feature, count(*) AS n,
         CASE WHEN var_pop(rideDistance) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(rideDistance, winPlacePerc) END AS corr
  FROM player_stats
  WHERE rideDistance IS NOT NULL AND NOT isnan(rideDistance) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'roadKills' AS feature, count(*) AS n,
         CASE WHEN var_pop(roadKills) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(roadKills, winPlacePerc) END AS corr
  FROM player_stats
  WHERE roadKills IS NOT NULL AND NOT isnan(roadKills) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'swimDistance' AS feature, count(*) AS n,
         CASE WHEN var_pop(swimDistance) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(swimDistance, winPlacePerc) END AS corr
  FROM player_stats
  WHERE swimDistance IS NOT NULL AND NOT isnan(swimDistance) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'vehicleDestroys' AS feature, count(*) AS n,
         CASE WHEN var_pop(vehicleDestroys) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(vehicleDestroys, winPlacePerc) END AS corr
  FROM player_stats
  WHERE vehicleDestroys IS NOT NULL AND NOT isnan(vehicleDestroys) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'walkDistance' AS feature, count(*) AS n,
         CASE WHEN var_pop(walkDistance) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(walkDistance, winPlacePerc) END AS corr
  FROM player_stats
  WHERE walkDistance IS NOT NULL AND NOT isnan(walkDistance) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'weaponsAcquired' AS feature, count(*) AS n,
         CASE WHEN var_pop(weaponsAcquired) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(weaponsAcquired, winPlacePerc) END AS corr
  FROM player_stats
  WHERE weaponsAcquired IS NOT NULL AND NOT isnan(weaponsAcquired) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'matchDuration' AS feature, count(*) AS n,
         CASE WHEN var_pop(matchDuration) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(matchDuration, winPlacePerc) END AS corr
  FROM player_stats
  WHERE matchDuration IS NOT NULL AND NOT isnan(matchDuration) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'maxPlace' AS feature, count(*) AS n,
         CASE WHEN var_pop(maxPlace) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(maxPlace, winPlacePerc) END AS corr
  FROM player_stats
  WHERE maxPlace IS NOT NULL AND NOT isnan(maxPlace) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'numGroups' AS feature, count(*) AS n,
         CASE WHEN var_pop(numGroups) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(numGroups, winPlacePerc) END AS corr
  FROM player_stats
  WHERE numGroups IS NOT NULL AND NOT isnan(numGroups) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  UNION ALL
  SELECT 'teamKills' AS feature, count(*) AS n,
         CASE WHEN var_pop(teamKills) > 0 AND var_pop(winPlacePerc) > 0 THEN corr(teamKills, winPlacePerc) END AS corr
  FROM player_stats
  WHERE teamKills IS NOT NULL AND NOT isnan(teamKills) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
)
SELECT feature, n, corr, (corr IS NULL OR abs(corr) < 0.1) AS weak,
       CAST(row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM c
