-- Groups whose members carry two or more distinct labels.
WITH l AS (
  SELECT groupId, list_sort(list_distinct(list(winPlacePerc))) AS labels
  FROM player_stats WHERE winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc)
  GROUP BY groupId
),
g AS (SELECT groupId, min(matchId) AS matchId, count(DISTINCT Id) AS players FROM player_stats GROUP BY groupId)
SELECT g.groupId, g.matchId, g.players, l.labels
FROM l JOIN g USING (groupId) WHERE len(l.labels) >= 2
