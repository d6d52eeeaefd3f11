-- Rows and longest text per form of the kill-rating text.
WITH f AS (
  SELECT CASE
      WHEN killPoints IS NULL THEN 'null'
      WHEN regexp_matches(killPoints, '^\s*$') THEN 'empty'
      WHEN regexp_matches(killPoints, '^[0-9]+$') THEN 'integer'
      WHEN regexp_matches(killPoints, '^\s*[0-9]+\s*$') THEN 'padded_integer'
      WHEN regexp_matches(regexp_replace(killPoints, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND regexp_matches(regexp_replace(killPoints, '^\s+|\s+$', '', 'g'), '\.[0-9]') THEN 'decimal'
      WHEN lower(regexp_replace(killPoints, '^\s+|\s+$', '', 'g')) IN ('na', 'n/a', 'null', 'none') THEN 'marker'
      WHEN length(killPoints) > 40 THEN 'long'
      ELSE 'other' END AS form,
    coalesce(length(killPoints), 0) AS len
  FROM player_stats
)
SELECT form, count(*) AS "rows", CAST(max(len) AS INTEGER) AS max_length FROM f GROUP BY form
