-- Each click with the latest category rule of its key at or before its event time.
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
, joined AS (
  SELECT c.kafka_partition, c.kafka_offset, c.category_id,
         arg_max({'u': d.updated_at, 'p': d.parent_category_id}, (d.updated_at, d.parent_category_id)) AS r
  FROM clicks c JOIN category_dim d ON d.sub_category_id = c.category_id AND d.updated_at <= c.ts
  GROUP BY ALL)
SELECT kafka_partition, kafka_offset, category_id, timezone('UTC', r.u) AS rule_updated_at,
       r.p AS parent_category_id
FROM joined
