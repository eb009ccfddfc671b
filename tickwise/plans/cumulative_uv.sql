-- Distinct users seen before the end of each ten-minute bucket holding a click.
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, payload FROM behavior_log),
j AS (
  SELECT *, try(json(payload)) AS doc FROM m),
f AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         json_extract_string(doc, '$.user_id') AS u, json_extract_string(doc, '$.item_id') AS i,
         json_extract_string(doc, '$.category_id') AS c, json_extract_string(doc, '$.behavior') AS behavior,
         json_extract_string(doc, '$.ts') AS t, json_type(doc) AS jt
  FROM j),
clicks AS (
  SELECT kafka_partition, kafka_offset, u::BIGINT AS user_id, i::BIGINT AS item_id,
         c::BIGINT AS category_id, behavior,
         strptime(t, '%Y-%m-%dT%H:%M:%SZ') AS ts, timezone('UTC', kafka_ts) AS kafka_ts
  FROM f
  WHERE jt = 'OBJECT' AND regexp_full_match(u, '-?\d+') AND regexp_full_match(i, '-?\d+')
    AND (c IS NULL OR regexp_full_match(c, '-?\d+')) AND behavior IS NOT NULL
    AND regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')),
b AS (SELECT user_id, make_timestamp(epoch_us(ts) - epoch_us(ts) % 600000000) AS bucket FROM clicks),
firsts AS (SELECT user_id, min(bucket) AS bucket FROM b GROUP BY user_id),
nb AS (SELECT bucket, count(*) AS k FROM firsts GROUP BY bucket),
all_b AS (SELECT DISTINCT bucket FROM b)
SELECT strftime(a.bucket, '%Y-%m-%d %H:%M') AS label,
       sum(coalesce(nb.k, 0)) OVER (ORDER BY a.bucket ROWS UNBOUNDED PRECEDING)::BIGINT AS uv
FROM all_b a LEFT JOIN nb USING (bucket)
