-- Rating columns with their missing-value markers turned into nulls.
WITH t AS (
  SELECT Id, rankPoints, winPoints,
         CASE WHEN regexp_matches(regexp_replace(killPoints, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(killPoints, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS kp,
         (rankPoints IS NOT NULL AND NOT isnan(rankPoints) AND rankPoints <> -1) AS rank_set
  FROM player_stats
)
SELECT Id,
       CASE WHEN rank_set AND kp = 0 THEN NULL ELSE kp END AS kill_points,
       CASE WHEN rankPoints <> -1 THEN rankPoints END AS rank_points,
       CASE WHEN rank_set AND winPoints = 0 THEN NULL ELSE winPoints END AS win_points
FROM t
