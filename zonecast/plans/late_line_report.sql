-- Per shard: lines arriving more than an hour after their upload began, and the largest delay.
WITH st AS (SELECT upload_id, min(received_at) AS start FROM stat_lines GROUP BY upload_id),
d AS (
  SELECT l.shard, l.upload_id, l.line_no, epoch_us(l.received_at) - epoch_us(st.start) AS delay_us
  FROM stat_lines l JOIN st USING (upload_id)
),
late AS (SELECT shard, upload_id, line_no, max(delay_us) AS delay_us FROM d WHERE delay_us > 3600000000 GROUP BY ALL)
SELECT shard, count(*) AS late_lines, CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM late GROUP BY shard
