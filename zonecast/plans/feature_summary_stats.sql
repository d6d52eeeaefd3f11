-- Count, missing, mean, spread and range of every double column.
SELECT 'assists' AS "column", count(*) FILTER (WHERE assists IS NOT NULL AND NOT isnan(assists)) AS present,
         CAST(count_if(assists IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(assists)) AS BIGINT) AS nans,
         avg(assists) FILTER (WHERE NOT isnan(assists)) AS mean,
         CASE WHEN count(*) FILTER (WHERE assists IS NOT NULL AND NOT isnan(assists)) >= 2
              THEN stddev_samp(assists) FILTER (WHERE NOT isnan(assists)) END AS stddev,
         min(assists) FILTER (WHERE NOT isnan(assists)) AS min, max(assists) FILTER (WHERE NOT isnan(assists)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'boosts' AS "column", count(*) FILTER (WHERE boosts IS NOT NULL AND NOT isnan(boosts)) AS present,
         CAST(count_if(boosts IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(boosts)) AS BIGINT) AS nans,
         avg(boosts) FILTER (WHERE NOT isnan(boosts)) AS mean,
         CASE WHEN count(*) FILTER (WHERE boosts IS NOT NULL AND NOT isnan(boosts)) >= 2
              THEN stddev_samp(boosts) FILTER (WHERE NOT isnan(boosts)) END AS stddev,
         min(boosts) FILTER (WHERE NOT isnan(boosts)) AS min, max(boosts) FILTER (WHERE NOT isnan(boosts)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'damageDealt' AS "column", count(*) FILTER (WHERE damageDealt IS NOT NULL AND NOT isnan(damageDealt)) AS present,
         CAST(count_if(damageDealt IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(damageDealt)) AS BIGINT) AS nans,
         avg(damageDealt) FILTER (WHERE NOT isnan(damageDealt)) AS mean,
         CASE WHEN count(*) FILTER (WHERE damageDealt IS NOT NULL AND NOT isnan(damageDealt)) >= 2
              THEN stddev_samp(damageDealt) FILTER (WHERE NOT isnan(damageDealt)) END AS stddev,
         min(damageDealt) FILTER (WHERE NOT isnan(damageDealt)) AS min, max(damageDealt) FILTER (WHERE NOT isnan(damageDealt)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'DBNOs' AS "column", count(*) FILTER (WHERE DBNOs IS NOT NULL AND NOT isnan(DBNOs)) AS present,
         CAST(count_if(DBNOs IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(DBNOs)) AS BIGINT) AS nans,
         avg(DBNOs) FILTER (WHERE NOT isnan(DBNOs)) AS mean,
         CASE WHEN count(*) FILTER (WHERE DBNOs IS NOT NULL AND NOT isnan(DBNOs)) >= 2
              THEN stddev_samp(DBNOs) FILTER (WHERE NOT isnan(DBNOs)) END AS stddev,
         min(DBNOs) FILTER (WHERE NOT isnan(DBNOs)) AS min, max(DBNOs) FILTER (WHERE NOT isnan(DBNOs)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'headshotKills' AS "column", count(*) FILTER (WHERE headshotKills IS NOT NULL AND NOT isnan(headshotKills)) AS present,
         CAST(count_if(headshotKills IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(headshotKills)) AS BIGINT) AS nans,
         avg(headshotKills) FILTER (WHERE NOT isnan(headshotKills)) AS mean,
         CASE WHEN count(*) FILTER (WHERE headshotKills IS NOT NULL AND NOT isnan(headshotKills)) >= 2
              THEN stddev_samp(headshotKills) FILTER (WHERE NOT isnan(headshotKills)) END AS stddev,
         min(headshotKills) FILTER (WHERE NOT isnan(headshotKills)) AS min, max(headshotKills) FILTER (WHERE NOT isnan(headshotKills)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'heals' AS "column", count(*) FILTER (WHERE heals IS NOT NULL AND NOT isnan(heals)) AS present,
         CAST(count_if(heals IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(heals)) AS BIGINT) AS nans,
         avg(heals) FILTER (WHERE NOT isnan(heals)) AS mean,
         CASE WHEN count(*) FILTER (WHERE heals IS NOT NULL AND NOT isnan(heals)) >= 2
              THEN stddev_samp(heals) FILTER (WHERE NOT isnan(heals)) END AS stddev,
         min(heals) FILTER (WHERE NOT isnan(heals)) AS min, max(heals) FILTER (WHERE NOT isnan(heals)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'killPlace' AS "column", count(*) FILTER (WHERE killPlace IS NOT NULL AND NOT isnan(killPlace)) AS present,
         CAST(count_if(killPlace IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(killPlace)) AS BIGINT) AS nans,
         avg(killPlace) FILTER (WHERE NOT isnan(killPlace)) AS mean,
         CASE WHEN count(*) FILTER (WHERE killPlace IS NOT NULL AND NOT isnan(killPlace)) >= 2
              THEN stddev_samp(killPlace) FILTER (WHERE NOT isnan(killPlace)) END AS stddev,
         min(killPlace) FILTER (WHERE NOT isnan(killPlace)) AS min, max(killPlace) FILTER (WHERE NOT isnan(killPlace)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'kills' AS "column", count(*) FILTER (WHERE kills IS NOT NULL AND NOT isnan(kills)) AS present,
         CAST(count_if(kills IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(kills)) AS BIGINT) AS nans,
         avg(kills) FILTER (WHERE NOT isnan(kills)) AS mean,
         CASE WHEN count(*) FILTER (WHERE kills IS NOT NULL AND NOT isnan(kills)) >= 2
              THEN stddev_samp(kills) FILTER (WHERE NOT isnan(kills)) END AS stddev,
         min(kills) FILTER (WHERE NOT isnan(kills)) AS min, max(kills) FILTER (WHERE NOT isnan(kills)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'killStreaks' AS "column", count(*) FILTER (WHERE killStreaks IS NOT NULL AND NOT isnan(killStreaks)) AS present,
         CAST(count_if(killStreaks IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(killStreaks)) AS BIGINT) AS nans,
         avg(killStreaks) FILTER (WHERE NOT isnan(killStreaks)) AS mean,
         CASE WHEN count(*) FILTER (WHERE killStreaks IS NOT NULL AND NOT isnan(killStreaks)) >= 2
              THEN stddev_samp(killStreaks) FILTER (WHERE NOT isnan(killStreaks)) END AS stddev,
         min(killStreaks) FILTER (WHERE NOT isnan(killStreaks)) AS min, max(killStreaks) FILTER (WHERE NOT isnan(killStreaks)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'longestKill' AS "column", count(*) FILTER (WHERE longestKill IS NOT NULL AND NOT isnan(longestKill)) AS present,
         CAST(count_if(longestKill IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(longestKill)) AS BIGINT) AS nans,
         avg(longestKill) FILTER (WHERE NOT isnan(longestKill)) AS mean,
         CASE WHEN count(*) FILTER (WHERE longestKill IS NOT NULL AND NOT isnan(longestKill)) >= 2
              THEN stddev_samp(longestKill) FILTER (WHERE NOT isnan(longestKill)) END AS stddev,
         min(longestKill) FILTER (WHERE NOT isnan(longestKill)) AS min, max(longestKill) FILTER (WHERE NOT isnan(longestKill)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'matchDuration' AS "column", count(*) FILTER (WHERE matchDuration IS NOT NULL AND NOT isnan(matchDuration)) AS present,
         CAST(count_if(matchDuration IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(matchDuration)) AS BIGINT) AS nans,
         avg(matchDuration) FILTER (WHERE NOT isnan(matchDuration)) AS mean,
         CASE WHEN count(*) FILTER (WHERE matchDuration IS NOT NULL AND NOT isnan(matchDuration)) >= 2
              THEN stddev_samp(matchDuration) FILTER (WHERE NOT isnan(matchDuration)) END AS stddev,
         min(matchDuration) FILTER (WHERE NOT isnan(matchDuration)) AS min, max(matchDuration) FILTER (WHERE NOT isnan(matchDuration)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'maxPlace' AS "column", count(*) FILTER (WHERE maxPlace IS NOT NULL AND NOT isnan(maxPlace)) AS present,
         CAST(count_if(maxPlace IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(maxPlace)) AS BIGINT) AS nans,
         avg(maxPlace) FILTER (WHERE NOT isnan(maxPlace)) AS mean,
         CASE WHEN count(*) FILTER (WHERE maxPlace IS NOT NULL AND NOT isnan(maxPlace)) >= 2
              THEN stddev_samp(maxPlace) FILTER (WHERE NOT isnan(maxPlace)) END AS stddev,
         min(maxPlace) FILTER (WHERE NOT isnan(maxPlace)) AS min, max(maxPlace) FILTER (WHERE NOT isnan(maxPlace)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'numGroups' AS "column", count(*) FILTER (WHERE numGroups IS NOT NULL AND NOT isnan(numGroups)) AS present,
         CAST(count_if(numGroups IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(numGroups)) AS BIGINT) AS nans,
         avg(numGroups) FILTER (WHERE NOT isnan(numGroups)) AS mean,
         CASE WHEN count(*) FILTER (WHERE numGroups IS NOT NULL AND NOT isnan(numGroups)) >= 2
              THEN stddev_samp(numGroups) FILTER (WHERE NOT isnan(numGroups)) END AS stddev,
         min(numGroups) FILTER (WHERE NOT isnan(numGroups)) AS min, max(numGroups) FILTER (WHERE NOT isnan(numGroups)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'rankPoints' AS "column", count(*) FILTER (WHERE rankPoints IS NOT NULL AND NOT isnan(rankPoints)) AS present,
         CAST(count_if(rankPoints IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(rankPoints)) AS BIGINT) AS nans,
         avg(rankPoints) FILTER (WHERE NOT isnan(rankPoints)) AS mean,
         CASE WHEN count(*) FILTER (WHERE rankPoints IS NOT NULL AND NOT isnan(rankPoints)) >= 2
              THEN stddev_samp(rankPoints) FILTER (WHERE NOT isnan(rankPoints)) END AS stddev,
         min(rankPoints) FILTER (WHERE NOT isnan(rankPoints)) AS min, max(rankPoints) FILTER (WHERE NOT isnan(rankPoints)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'revives' AS "column", count(*) FILTER (WHERE revives IS NOT NULL AND NOT isnan(revives)) AS present,
         CAST(count_if(revives IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(revives)) AS BIGINT) AS nans,
         avg(revives) FILTER (WHERE NOT isnan(revives)) AS mean,
         CASE WHEN count(*) FILTER (WHERE revives IS NOT NULL AND NOT isnan(revives)) >= 2
              THEN stddev_samp(revives) FILTER (WHERE NOT isnan(revives)) END AS stddev,
         min(revives) FILTER (WHERE NOT isnan(revives)) AS min, max(revives) FILTER (WHERE NOT isnan(revives)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'rideDistance' AS "column", count(*) FILTER (WHERE rideDistance IS NOT NULL AND NOT isnan(rideDistance)) AS present,
         CAST(count_if(rideDistance IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(rideDistance)) AS BIGINT) AS nans,
         avg(rideDistance) FILTER (WHERE NOT isnan(rideDistance)) AS mean,
         CASE WHEN count(*) FILTER (WHERE rideDistance IS NOT NULL AND NOT isnan(rideDistance)) >= 2
              THEN stddev_samp(rideDistance) FILTER (WHERE NOT isnan(rideDistance)) END AS stddev,
         min(rideDistance) FILTER (WHERE NOT isnan(rideDistance)) AS min, max(rideDistance) FILTER (WHERE NOT isnan(rideDistance)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'roadKills' AS "column", count(*) FILTER (WHERE roadKills IS NOT NULL AND NOT isnan(roadKills)) AS present,
         CAST(count_if(roadKills IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(roadKills)) AS BIGINT) AS nans,
         avg(roadKills) FILTER (WHERE NOT isnan(roadKills)) AS mean,
         CASE WHEN count(*) FILTER (WHERE roadKills IS NOT NULL AND NOT isnan(roadKills)) >= 2
              THEN stddev_samp(roadKills) FILTER (WHERE NOT isnan(roadKills)) END AS stddev,
         min(roadKills) FILTER (WHERE NOT isnan(roadKills)) AS min, max(roadKills) FILTER (WHERE NOT isnan(roadKills)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'swimDistance' AS "column", count(*) FILTER (WHERE swimDistance IS NOT NULL AND NOT isnan(swimDistance)) AS present,
         CAST(count_if(swimDistance IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(swimDistance)) AS BIGINT) AS nans,
         avg(swimDistance) FILTER (WHERE NOT isnan(swimDistance)) AS mean,
         CASE WHEN count(*) FILTER (WHERE swimDistance IS NOT NULL AND NOT isnan(swimDistance)) >= 2
              THEN stddev_samp(swimDistance) FILTER (WHERE NOT isnan(swimDistance)) END AS stddev,
         min(swimDistance) FILTER (WHERE NOT isnan(swimDistance)) AS min, max(swimDistance) FILTER (WHERE NOT isnan(swimDistance)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'teamKills' AS "column", count(*) FILTER (WHERE teamKills IS NOT NULL AND NOT isnan(teamKills)) AS present,
         CAST(count_if(teamKills IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(teamKills)) AS BIGINT) AS nans,
         avg(teamKills) FILTER (WHERE NOT isnan(teamKills)) AS mean,
         CASE WHEN count(*) FILTER (WHERE teamKills IS NOT NULL AND NOT isnan(teamKills)) >= 2
              THEN stddev_samp(teamKills) FILTER (WHERE NOT isnan(teamKills)) END AS stddev,
         min(teamKills) FILTER (WHERE NOT isnan(teamKills)) AS min, max(teamKills) FILTER (WHERE NOT isnan(teamKills)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'vehicleDestroys' AS "column", count(*) FILTER (WHERE vehicleDestroys IS NOT NULL AND NOT isnan(vehicleDestroys)) AS present,
         CAST(count_if(vehicleDestroys IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(vehicleDestroys)) AS BIGINT) AS nans,
         avg(vehicleDestroys) FILTER (WHERE NOT isnan(vehicleDestroys)) AS mean,
         CASE WHEN count(*) FILTER (WHERE vehicleDestroys IS NOT NULL AND NOT isnan(vehicleDestroys)) >= 2
              THEN stddev_samp(vehicleDestroys) FILTER (WHERE NOT isnan(vehicleDestroys)) END AS stddev,
         min(vehicleDestroys) FILTER (WHERE NOT isnan(vehicleDestroys)) AS min, max(vehicleDestroys) FILTER (WHERE NOT isnan(vehicleDestroys)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'walkDistance' AS "column", count(*) FILTER (WHERE walkDistance IS NOT NULL AND NOT isnan(walkDistance)) AS present,
         CAST(count_if(walkDistance IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(walkDistance)) AS BIGINT) AS nans,
         avg(walkDistance) FILTER (WHERE NOT isnan(walkDistance)) AS mean,
         CASE WHEN count(*) FILTER (WHERE walkDistance IS NOT NULL AND NOT isnan(walkDistance)) >= 2
              THEN stddev_samp(walkDistance) FILTER (WHERE NOT isnan(walkDistance)) END AS stddev,
         min(walkDistance) FILTER (WHERE NOT isnan(walkDistance)) AS min, max(walkDistance) FILTER (WHERE NOT isnan(walkDistance)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'weaponsAcquired' AS "column", count(*) FILTER (WHERE weaponsAcquired IS NOT NULL AND NOT isnan(weaponsAcquired)) AS present,
         CAST(count_if(weaponsAcquired IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(weaponsAcquired)) AS BIGINT) AS nans,
         avg(weaponsAcquired) FILTER (WHERE NOT isnan(weaponsAcquired)) AS mean,
         CASE WHEN count(*) FILTER (WHERE weaponsAcquired IS NOT NULL AND NOT isnan(weaponsAcquired)) >= 2
              THEN stddev_samp(weaponsAcquired) FILTER (WHERE NOT isnan(weaponsAcquired)) END AS stddev,
         min(weaponsAcquired) FILTER (WHERE NOT isnan(weaponsAcquired)) AS min, max(weaponsAcquired) FILTER (WHERE NOT isnan(weaponsAcquired)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'winPoints' AS "column", count(*) FILTER (WHERE winPoints IS NOT NULL AND NOT isnan(winPoints)) AS present,
         CAST(count_if(winPoints IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(winPoints)) AS BIGINT) AS nans,
         avg(winPoints) FILTER (WHERE NOT isnan(winPoints)) AS mean,
         CASE WHEN count(*) FILTER (WHERE winPoints IS NOT NULL AND NOT isnan(winPoints)) >= 2
              THEN stddev_samp(winPoints) FILTER (WHERE NOT isnan(winPoints)) END AS stddev,
         min(winPoints) FILTER (WHERE NOT isnan(winPoints)) AS min, max(winPoints) FILTER (WHERE NOT isnan(winPoints)) AS max
  FROM player_stats
  UNION ALL
  SELECT 'winPlacePerc' AS "column", count(*) FILTER (WHERE winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)) AS present,
         CAST(count_if(winPlacePerc IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(winPlacePerc)) AS BIGINT) AS nans,
         avg(winPlacePerc) FILTER (WHERE NOT isnan(winPlacePerc)) AS mean,
         CASE WHEN count(*) FILTER (WHERE winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)) >= 2
              THEN stddev_samp(winPlacePerc) FILTER (WHERE NOT isnan(winPlacePerc)) END AS stddev,
         min(winPlacePerc) FILTER (WHERE NOT isnan(winPlacePerc)) AS min, max(winPlacePerc) FILTER (WHERE NOT isnan(winPlacePerc)) AS max
  FROM player_stats
