-- Rows breaking any data-dictionary rule, with the broken rule names in rule order.
WITH r AS (
  SELECT Id, list_filter([
    CASE WHEN NOT (winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)) THEN 'label_present' END,
    CASE WHEN winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc) AND NOT (winPlacePerc >= 0 AND winPlacePerc <= 1) THEN 'label_range' END,
    CASE WHEN (assists IS NOT NULL AND NOT isnan(assists) AND assists < 0) OR (boosts IS NOT NULL AND NOT isnan(boosts) AND boosts < 0) OR (DBNOs IS NOT NULL AND NOT isnan(DBNOs) AND DBNOs < 0) OR (headshotKills IS NOT NULL AND NOT isnan(headshotKills) AND headshotKills < 0) OR (heals IS NOT NULL AND NOT isnan(heals) AND heals < 0) OR (kills IS NOT NULL AND NOT isnan(kills) AND kills < 0) OR (killStreaks IS NOT NULL AND NOT isnan(killStreaks) AND killStreaks < 0) OR (revives IS NOT NULL AND NOT isnan(revives) AND revives < 0) OR (roadKills IS NOT NULL AND NOT isnan(roadKills) AND roadKills < 0) OR (teamKills IS NOT NULL AND NOT isnan(teamKills) AND teamKills < 0) OR (vehicleDestroys IS NOT NULL AND NOT isnan(vehicleDestroys) AND vehicleDestroys < 0) OR (weaponsAcquired IS NOT NULL AND NOT isnan(weaponsAcquired) AND weaponsAcquired < 0) OR (damageDealt IS NOT NULL AND NOT isnan(damageDealt) AND damageDealt < 0) OR (longestKill IS NOT NULL AND NOT isnan(longestKill) AND longestKill < 0) OR (rideDistance IS NOT NULL AND NOT isnan(rideDistance) AND rideDistance < 0) OR (swimDistance IS NOT NULL AND NOT isnan(swimDistance) AND swimDistance < 0) OR (walkDistance IS NOT NULL AND NOT isnan(walkDistance) AND walkDistance < 0) THEN 'non_negative' END,
    CASE WHEN (assists IS NOT NULL AND NOT isnan(assists) AND assists <> floor(assists)) OR (boosts IS NOT NULL AND NOT isnan(boosts) AND boosts <> floor(boosts)) OR (DBNOs IS NOT NULL AND NOT isnan(DBNOs) AND DBNOs <> floor(DBNOs)) OR (headshotKills IS NOT NULL AND NOT isnan(headshotKills) AND headshotKills <> floor(headshotKills)) OR (heals IS NOT NULL AND NOT isnan(heals) AND heals <> floor(heals)) OR (kills IS NOT NULL AND NOT isnan(kills) AND kills <> floor(kills)) OR (killStreaks IS NOT NULL AND NOT isnan(killStreaks) AND killStreaks <> floor(killStreaks)) OR (revives IS NOT NULL AND NOT isnan(revives) AND revives <> floor(revives)) OR (roadKills IS NOT NULL AND NOT isnan(roadKills) AND roadKills <> floor(roadKills)) OR (teamKills IS NOT NULL AND NOT isnan(teamKills) AND teamKills <> floor(teamKills)) OR (vehicleDestroys IS NOT NULL AND NOT isnan(vehicleDestroys) AND vehicleDestroys <> floor(vehicleDestroys)) OR (weaponsAcquired IS NOT NULL AND NOT isnan(weaponsAcquired) AND weaponsAcquired <> floor(weaponsAcquired)) THEN 'whole_counts' END,
    CASE WHEN headshotKills IS NOT NULL AND NOT isnan(headshotKills) AND kills IS NOT NULL AND NOT isnan(kills) AND NOT (headshotKills <= kills) THEN 'headshots_le_kills' END,
    CASE WHEN killStreaks IS NOT NULL AND NOT isnan(killStreaks) AND kills IS NOT NULL AND NOT isnan(kills) AND NOT (killStreaks <= kills) THEN 'streak_le_kills' END,
    CASE WHEN numGroups IS NOT NULL AND NOT isnan(numGroups) AND maxPlace IS NOT NULL AND NOT isnan(maxPlace) AND NOT (numGroups <= maxPlace) THEN 'groups_le_maxplace' END,
    CASE WHEN killPlace IS NOT NULL AND NOT isnan(killPlace) AND NOT (killPlace >= 1) THEN 'killplace_positive' END
  ], lambda x: x IS NOT NULL) AS failed
  FROM player_stats
)
SELECT Id, failed FROM r WHERE len(failed) > 0
