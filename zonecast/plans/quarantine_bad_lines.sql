-- Data lines that do not parse cleanly, with the first reason that applies.
WITH u AS (
  SELECT shard, line_no, min(line) AS line FROM stat_lines WHERE line_no >= 1 GROUP BY shard, line_no
),
c AS (SELECT shard, line_no, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS line FROM u),
p AS (SELECT shard, line_no, line, list_transform(string_split(line, ','), lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN substr(x, 2, length(x) - 2) ELSE x END) AS f FROM c),
r AS (
  SELECT shard, line_no, line,
         CASE WHEN line = '' THEN 'empty'
              WHEN len(f) <> 29 THEN 'field_count'
              WHEN (f[4] <> '' AND NOT regexp_matches(f[4], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[4] <> 'NaN') OR (f[5] <> '' AND NOT regexp_matches(f[5], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[5] <> 'NaN') OR (f[6] <> '' AND NOT regexp_matches(f[6], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[6] <> 'NaN') OR (f[7] <> '' AND NOT regexp_matches(f[7], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[7] <> 'NaN') OR (f[8] <> '' AND NOT regexp_matches(f[8], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[8] <> 'NaN') OR (f[9] <> '' AND NOT regexp_matches(f[9], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[9] <> 'NaN') OR (f[10] <> '' AND NOT regexp_matches(f[10], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[10] <> 'NaN') OR (f[12] <> '' AND NOT regexp_matches(f[12], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[12] <> 'NaN') OR (f[13] <> '' AND NOT regexp_matches(f[13], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[13] <> 'NaN') OR (f[14] <> '' AND NOT regexp_matches(f[14], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[14] <> 'NaN') OR (f[15] <> '' AND NOT regexp_matches(f[15], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[15] <> 'NaN') OR (f[17] <> '' AND NOT regexp_matches(f[17], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[17] <> 'NaN') OR (f[18] <> '' AND NOT regexp_matches(f[18], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[18] <> 'NaN') OR (f[19] <> '' AND NOT regexp_matches(f[19], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[19] <> 'NaN') OR (f[20] <> '' AND NOT regexp_matches(f[20], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[20] <> 'NaN') OR (f[21] <> '' AND NOT regexp_matches(f[21], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[21] <> 'NaN') OR (f[22] <> '' AND NOT regexp_matches(f[22], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[22] <> 'NaN') OR (f[23] <> '' AND NOT regexp_matches(f[23], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[23] <> 'NaN') OR (f[24] <> '' AND NOT regexp_matches(f[24], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[24] <> 'NaN') OR (f[25] <> '' AND NOT regexp_matches(f[25], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[25] <> 'NaN') OR (f[26] <> '' AND NOT regexp_matches(f[26], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[26] <> 'NaN') OR (f[27] <> '' AND NOT regexp_matches(f[27], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[27] <> 'NaN') OR (f[28] <> '' AND NOT regexp_matches(f[28], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[28] <> 'NaN') OR (f[29] <> '' AND NOT regexp_matches(f[29], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND f[29] <> 'NaN') THEN 'bad_number'
              WHEN NOT regexp_matches(f[1], '^[0-9a-f]{14}$') OR NOT regexp_matches(f[2], '^[0-9a-f]{14}$') OR NOT regexp_matches(f[3], '^[0-9a-f]{14}$') THEN 'bad_id' END AS reason
  FROM p
)
SELECT shard, line_no, reason, line FROM r WHERE reason IS NOT NULL
