-- Players, matches and share of rows per canonical game mode.
WITH p AS (
  SELECT coalesce(m.matchType, 'unknown') AS mode, m.family, m.perspective, s.matchId
  FROM player_stats s LEFT JOIN match_modes m ON lower(regexp_replace(s.matchType, '^\s+|\s+$', '', 'g')) = m.matchType
)
SELECT mode, any_value(family) AS family, any_value(perspective) AS perspective,
       count(*) AS players, count(DISTINCT matchId) AS matches,
       count(*) / sum(count(*)) OVER () AS share
FROM p GROUP BY mode
