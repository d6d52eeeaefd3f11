-- Pearson correlation of every ordered pair of the 17 modelling variables.
WITH m AS (SELECT row_number() OVER () AS rid, assists, boosts, damageDealt, DBNOs, headshotKills, heals, killPlace, kills, killStreaks, revives, rideDistance, roadKills, swimDistance, vehicleDestroys, walkDistance, weaponsAcquired, winPlacePerc FROM player_stats WHERE assists IS NOT NULL AND NOT isnan(assists) AND boosts IS NOT NULL AND NOT isnan(boosts) AND damageDealt IS NOT NULL AND NOT isnan(damageDealt) AND DBNOs IS NOT NULL AND NOT isnan(DBNOs) AND headshotKills IS NOT NULL AND NOT isnan(headshotKills) AND heals IS NOT NULL AND NOT isnan(heals) AND killPlace IS NOT NULL AND NOT isnan(killPlace) AND kills IS NOT NULL AND NOT isnan(kills) AND killStreaks IS NOT NULL AND NOT isnan(killStreaks) AND revives IS NOT NULL AND NOT isnan(revives) AND rideDistance IS NOT NULL AND NOT isnan(rideDistance) AND roadKills IS NOT NULL AND NOT isnan(roadKills) AND swimDistance IS NOT NULL AND NOT isnan(swimDistance) AND vehicleDestroys IS NOT NULL AND NOT isnan(vehicleDestroys) AND walkDistance IS NOT NULL AND NOT isnan(walkDistance) AND weaponsAcquired IS NOT NULL AND NOT isnan(weaponsAcquired) AND winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)),
l AS (
  SELECT rid, name, value FROM (
    UNPIVOT m ON assists, boosts, damageDealt, DBNOs, headshotKills, heals, killPlace, kills, killStreaks, revives, rideDistance, roadKills, swimDistance, vehicleDestroys, walkDistance, weaponsAcquired, winPlacePerc INTO NAME name VALUE value
  )
),
v AS (SELECT name, var_pop(value) > 0 AS varies FROM l GROUP BY name),
pairs AS (
  SELECT a.name AS "left", b.name AS "right", corr(a.value, b.value) AS c
  FROM l a JOIN l b USING (rid) GROUP BY a.name, b.name
)
SELECT p."left", p."right",
       CASE WHEN va.varies AND vb.varies THEN (CASE WHEN p."left" = p."right" THEN 1.0 ELSE p.c END) END AS corr
FROM pairs p JOIN v va ON va.name = p."left" JOIN v vb ON vb.name = p."right"
