-- Columns of the player table with Spark simple type names, positions from 1.
SELECT CAST(ordinal_position AS INTEGER) AS position,
       column_name AS "column",
       CASE data_type
         WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
         WHEN 'BIGINT' THEN 'bigint' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS type
FROM information_schema.columns
WHERE table_name = 'player_stats'
