-- Each order paid within 15 minutes with its buyer's last click at or before its creation.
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
o AS (
  SELECT order_id, min(ts) AS create_ts,
         first({'user_id': user_id, 'amount': amount} ORDER BY ts, amount DESC NULLS LAST, user_id DESC) AS r
  FROM order_events WHERE status = 'create' GROUP BY order_id),
paid AS (
  SELECT o.order_id, r.user_id AS user_id, timezone('UTC', create_ts) AS create_ts, r.amount AS amount
  FROM o WHERE (SELECT min(p.ts) FROM order_events p
                WHERE p.order_id = o.order_id AND p.status = 'pay' AND p.ts >= o.create_ts)
               < o.create_ts + INTERVAL 15 MINUTE),
last AS (
  SELECT order_id, arg_max(c, (c.ts, c.kafka_ts, c.kafka_partition, c.kafka_offset)) AS k
  FROM paid JOIN clicks c ON c.user_id = paid.user_id AND c.ts <= paid.create_ts GROUP BY order_id)
SELECT order_id, user_id, create_ts, amount, k.kafka_partition AS kafka_partition,
       k.kafka_offset AS kafka_offset, k.item_id AS item_id, k.category_id AS category_id,
       k.behavior AS behavior, k.ts AS click_ts
FROM paid LEFT JOIN last USING (order_id)
