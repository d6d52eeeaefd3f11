-- Rows per game family and label bucket.
SELECT coalesce(m.family, 'unknown') AS family,
       CASE WHEN winPlacePerc = 1 THEN 10 ELSE CAST(floor(10 * winPlacePerc) AS INTEGER) + 1 END AS bucket,
       count(*) AS "rows"
FROM player_stats s LEFT JOIN match_modes m ON lower(regexp_replace(s.matchType, '^\s+|\s+$', '', 'g')) = m.matchType
WHERE winPlacePerc IS NOT NULL AND NOT isnan(winPlacePerc) AND winPlacePerc >= 0 AND winPlacePerc <= 1
GROUP BY ALL
