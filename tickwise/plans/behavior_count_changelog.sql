-- The per-behaviour count as a change log of retractions and additions.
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
    AND regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z'))
, k AS (
  SELECT behavior, row_number() OVER (PARTITION BY behavior ORDER BY kafka_ts, kafka_partition, kafka_offset) AS k
  FROM clicks)
SELECT behavior, 2 * k - 2 AS seq, false AS is_add, k - 1 AS cnt FROM k WHERE k > 1
UNION ALL
SELECT behavior, 2 * k - 1, true, k FROM k
