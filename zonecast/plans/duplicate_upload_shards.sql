-- Shards landed more than once, with first and last landing starts and distinct line numbers.
WITH up AS (SELECT shard, upload_id, min(received_at) AS start FROM stat_lines GROUP BY shard, upload_id),
s AS (SELECT shard, count(*) AS uploads, min(start) AS first_start, max(start) AS last_start FROM up GROUP BY shard HAVING count(*) >= 2),
l AS (SELECT shard, count(DISTINCT line_no) AS lines FROM stat_lines GROUP BY shard)
SELECT s.shard, s.uploads, s.first_start, s.last_start, l.lines FROM s JOIN l USING (shard)
