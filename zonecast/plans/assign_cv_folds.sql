-- Fold and modelling row count per training Id.
SELECT Id, CAST(CAST('0x' || substr(md5('fold:20583761:' || Id), 1, 8) AS BIGINT) % 3 AS INTEGER) AS fold, count(*) AS "rows"
FROM player_stats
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
GROUP BY Id
