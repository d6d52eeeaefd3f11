-- Per feature: training and scoring mean and spread, and the mean shift in training std units.
WITH s AS (
  SELECT 'assists' AS feature,
         (SELECT avg(assists) FROM player_stats WHERE assists IS NOT NULL AND NOT isnan(assists)) AS train_mean,
         (SELECT stddev_pop(assists) FROM player_stats WHERE assists IS NOT NULL AND NOT isnan(assists)) AS train_std,
         (SELECT avg(CAST(assists AS DOUBLE)) FROM scoring_players WHERE assists IS NOT NULL AND NOT isnan(CAST(assists AS DOUBLE))) AS score_mean,
         (SELECT stddev_pop(CAST(assists AS DOUBLE)) FROM scoring_players WHERE assists IS NOT NULL AND NOT isnan(CAST(assists AS DOUBLE))) AS score_std
  UNION ALL
  SELECT 'boosts' AS feature,
         (SELECT avg(boosts) FROM player_stats WHERE boosts IS NOT NULL AND NOT isnan(boosts)) AS train_mean,
         (SELECT stddev_pop(boosts) FROM player_stats WHERE boosts IS NOT NULL AND NOT isnan(boosts)) AS train_std,
         (SELECT avg(CAST(boosts AS DOUBLE)) FROM scoring_players WHERE boosts IS NOT NULL AND NOT isnan(CAST(boosts AS DOUBLE))) AS score_mean,
         (SELECT stddev_pop(CAST(boosts AS DOUBLE)) FROM scoring_players WHERE boosts IS NOT NULL AND NOT isnan(CAST(boosts AS DOUBLE))) AS score_std
  UNION ALL
  SELECT 'damageDealt' AS feature,
         (SELECT avg(damageDealt) FROM player_stats WHERE damageDealt IS NOT NULL AND NOT isnan(damageDealt)) AS train_mean,
         (SELECT stddev_pop(damageDealt) FROM player_stats WHERE damageDealt IS NOT NULL AND NOT isnan(damageDealt)) AS train_std,
         (SELECT avg(CAST(damageDealt AS DOUBLE)) FROM scoring_players WHERE damageDealt IS NOT NULL AND NOT isnan(CAST(damageDealt AS DOUBLE))) AS score_mean,
         (SELECT stddev_pop(CAST(damageDealt AS DOUBLE)) FROM scoring_players WHERE damageDealt IS NOT NULL AND NOT isnan(CAST(damageDealt AS DOUBLE))) AS score_std
  UNION ALL
  SELECT 'DBNOs' AS feature,
         (SELECT avg(DBNOs) FROM player_stats WHERE DBNOs IS NOT NULL AND NOT isnan(DBNOs)) AS train_mean,
         (SELECT stddev_pop(DBNOs) FROM player_stats WHERE DBNOs IS NOT NULL AND NOT isnan(DBNOs)) AS train_std,
         (SELECT avg(CAST(DBNOs AS DOUBLE)) FROM scoring_players WHERE DBNOs IS NOT NULL AND NOT isnan(CAST(DBNOs AS DOUBLE))) AS score_mean,
         (SELECT stddev_pop(CAST(DBNOs AS DOUBLE)) FROM scoring_players WHERE DBNOs IS NOT NULL AND NOT isnan(CAST(DBNOs AS DOUBLE))) AS score_std
  UNION ALL
  SELECT 'headshotKills' AS feature,
         (SELECT avg(headshotKills) FROM player_stats WHERE headshotKills IS NOT NULL AND NOT isnan(headshotKills)) AS train_mean,
         (SELECT stddev_pop(headshotKills) FROM player_stats WHERE headshotKills IS NOT NULL AND NOT isnan(headshotKills)) AS train_std,
         (SELECT avg(CAST(headshotKills AS DOUBLE)) FROM scoring_players WHERE headshotKills IS NOT NULL AND NOT isnan(CAST(headshotKills AS DOUBLE))) AS score_mean,
         (SELECT stddev_pop(CAST(headshotKills AS DOUBLE)) FROM scoring_players WHERE headshotKills IS NOT NULL AND NOT isnan(CAST(headshotKills AS DOUBLE))) AS score_std
  UNION ALL
  SELECT 'heals' AS feature,
         (SELECT avg(heals) FROM player_stats WHERE heals IS NOT NULL AND NOT isnan(heals)) AS train_mean,
         (SELECT stddev_pop(heals) FROM player_stats WHERE heals IS NOT NULL AND NOT isnan(heals)) AS train_std,
         (SELECT avg(CAST(heals AS DOUBLE)) FROM scoring_players WHERE heals IS NOT NULL AND NOT isnan(CAST(heals AS DOUBLE))) AS score_mean,
         (SELECT stddev_pop(CAST(heals AS DOUBLE)) FROM scoring_players WHERE heals IS NOT NULL AND NOT isnan(CAST(heals AS DOUBLE))) AS score_std
  UNION ALL
  SELECT 'killPlace' AS feature,
         (SELECT avg(killPlace) FROM player_stats WHERE killPlace IS NOT NULL AND NOT isnan(killPlace)) AS train_mean,
         (SELECT stddev_pop(killPlace) FROM player_stats WHERE killPlace IS NOT NULL AND NOT isnan(killPlace)) AS train_std,
         (SELECT avg(CAST(killPlace AS DOUBLE)) FROM scoring_players WHERE killPlace IS NOT NULL AND NOT isnan(CAST(killPlace AS DOUBLE))) AS score_mean,
         (SELECT stddev_pop(CAST(killPlace AS DOUBLE)) FROM scoring_players WHERE killPlace IS NOT NULL AND NOT isnan(CAST(killPlace AS DOUBLE))) AS score_std
  UNION ALL
  SELECT 'kills' AS feature,
         (SELECT avg(kills) FROM player_stats WHERE kills IS NOT NULL AND NOT isnan(kills)) AS train_mean,
         (SELECT stddev_pop(kills) FROM player_stats WHERE kills IS NOT NULL AND NOT isnan(kills)) AS train_std,
         (SELECT avg(CAST(kills AS DOUBLE)) FROM scoring_players WHERE kills IS NOT NULL AND NOT isnan(CAST(kills AS DOUBLE))) AS score_mean,
         (SELECT stddev_pop(CAST(kills AS DOUBLE)) FROM scoring_players WHERE kills IS NOT NULL AND NOT isnan(CAST(kills AS DOUBLE))) AS score_std
  UNION ALL
  SELECT 'killStreaks' AS feature,
         (SELECT avg(killStreaks) FROM player_stats WHERE killStreaks IS NOT NULL AND NOT isnan(killStreaks)) AS train_mean,
         (SELECT stddev_pop(killStreaks) FROM player_stats WHERE killStreaks IS NOT NULL AND NOT isnan(killStreaks)) AS train_std,
         (SELECT avg(CAST(killStreaks AS DOUBLE)) FROM scoring_players WHERE killStreaks IS NOT NULL AND NOT isnan(CAST(killStreaks AS DOUBLE))) AS score_mean,
         (SELECT stddev_pop(CAST(killStreaks AS DOUBLE)) FROM scoring_players WHERE killStreaks IS NOT NULL AND NOT isnan(CAST(killStreaks AS DOUBLE))) AS score_std
  UNION ALL
  SELECT 'revives' AS feature,
         (SELECT avg(revives) FROM player_stats WHERE revives IS NOT NULL AND NOT isnan(revives)) AS train_mean,
         (SELECT stddev_pop(revives) FROM player_stats WHERE revives IS NOT NULL AND NOT isnan(revives)) AS train_std,
         (SELECT avg(CAST(revives AS DOUBLE)) FROM scoring_players WHERE revives IS NOT NULL AND NOT isnan(CAST(revives AS DOUBLE))) AS score_mean,
         (SELECT stddev_pop(CAST(revives AS DOUBLE)) FROM scoring_players WHERE revives IS NOT NULL AND NOT isnan(CAST(revives AS DOUBLE))) AS score_std
  UNION ALL
  SELECT 'rideDistance' AS feature,
         (SELECT avg(rideDistance) FROM player_stats WHERE rideDistance IS NOT NULL AND NOT isnan(rideDistance)) AS train_mean,
         (SELECT stddev_pop(rideDistance) FROM player_stats WHERE rideDistance IS NOT NULL AND NOT isnan(rideDistance)) AS train_std,
         (SELECT avg(CAST(rideDistance AS DOUBLE)) FROM scoring_players WHERE rideDistance IS NOT NULL AND NOT isnan(CAST(rideDistance AS DOUBLE))) AS score_mean,
         (SELECT stddev_pop(CAST(rideDistance AS DOUBLE)) FROM scoring_players WHERE rideDistance IS NOT NULL AND NOT isnan(CAST(rideDistance AS DOUBLE))) AS score_std
  UNION ALL
  SELECT 'roadKills' AS feature,
         (SELECT avg(roadKills) FROM player_stats WHERE roadKills IS NOT NULL AND NOT isnan(roadKills)) AS train_mean,
         (SELECT stddev_pop(roadKills) FROM player_stats WHERE roadKills IS NOT NULL AND NOT isnan(roadKills)) AS train_std,
         (SELECT avg(CAST(roadKills AS DOUBLE)) FROM scoring_players WHERE roadKills IS NOT NULL AND NOT isnan(CAST(roadKills AS DOUBLE))) AS score_mean,
         (SELECT stddev_pop(CAST(roadKills AS DOUBLE)) FROM scoring_players WHERE roadKills IS NOT NULL AND NOT isnan(CAST(roadKills AS DOUBLE))) AS score_std
  UNION ALL
  SELECT 'swimDistance' AS feature,
         (SELECT avg(swimDistance) FROM player_stats WHERE swimDistance IS NOT NULL AND NOT isnan(swimDistance)) AS train_mean,
         (SELECT stddev_pop(swimDistance) FROM player_stats WHERE swimDistance IS NOT NULL AND NOT isnan(swimDistance)) AS train_std,
         (SELECT avg(CAST(swimDistance AS DOUBLE)) FROM scoring_players WHERE swimDistance IS NOT NULL AND NOT isnan(CAST(swimDistance AS DOUBLE))) AS score_mean,
         (SELECT stddev_pop(CAST(swimDistance AS DOUBLE)) FROM scoring_players WHERE swimDistance IS NOT NULL AND NOT isnan(CAST(swimDistance AS DOUBLE))) AS score_std
  UNION ALL
  SELECT 'vehicleDestroys' AS feature,
         (SELECT avg(vehicleDestroys) FROM player_stats WHERE vehicleDestroys IS NOT NULL AND NOT isnan(vehicleDestroys)) AS train_mean,
         (SELECT stddev_pop(vehicleDestroys) FROM player_stats WHERE vehicleDestroys IS NOT NULL AND NOT isnan(vehicleDestroys)) AS train_std,
         (SELECT avg(CAST(vehicleDestroys AS DOUBLE)) FROM scoring_players WHERE vehicleDestroys IS NOT NULL AND NOT isnan(CAST(vehicleDestroys AS DOUBLE))) AS score_mean,
         (SELECT stddev_pop(CAST(vehicleDestroys AS DOUBLE)) FROM scoring_players WHERE vehicleDestroys IS NOT NULL AND NOT isnan(CAST(vehicleDestroys AS DOUBLE))) AS score_std
  UNION ALL
  SELECT 'walkDistance' AS feature,
         (SELECT avg(walkDistance) FROM player_stats WHERE walkDistance IS NOT NULL AND NOT isnan(walkDistance)) AS train_mean,
         (SELECT stddev_pop(walkDistance) FROM player_stats WHERE walkDistance IS NOT NULL AND NOT isnan(walkDistance)) AS train_std,
         (SELECT avg(CAST(walkDistance AS DOUBLE)) FROM scoring_players WHERE walkDistance IS NOT NULL AND NOT isnan(CAST(walkDistance AS DOUBLE))) AS score_mean,
         (SELECT stddev_pop(CAST(walkDistance AS DOUBLE)) FROM scoring_players WHERE walkDistance IS NOT NULL AND NOT isnan(CAST(walkDistance AS DOUBLE))) AS score_std
  UNION ALL
  SELECT 'weaponsAcquired' AS feature,
         (SELECT avg(weaponsAcquired) FROM player_stats WHERE weaponsAcquired IS NOT NULL AND NOT isnan(weaponsAcquired)) AS train_mean,
         (SELECT stddev_pop(weaponsAcquired) FROM player_stats WHERE weaponsAcquired IS NOT NULL AND NOT isnan(weaponsAcquired)) AS train_std,
         (SELECT avg(CAST(weaponsAcquired AS DOUBLE)) FROM scoring_players WHERE weaponsAcquired IS NOT NULL AND NOT isnan(CAST(weaponsAcquired AS DOUBLE))) AS score_mean,
         (SELECT stddev_pop(CAST(weaponsAcquired AS DOUBLE)) FROM scoring_players WHERE weaponsAcquired IS NOT NULL AND NOT isnan(CAST(weaponsAcquired AS DOUBLE))) AS score_std
)
SELECT feature, train_mean, train_std, score_mean, score_std,
       CASE WHEN train_std <> 0 THEN (score_mean - train_mean) / train_std END AS shift
FROM s
