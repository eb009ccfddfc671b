-- Buys per parent category name with the dimension row valid at arrival.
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
  SELECT c.kafka_partition, c.kafka_offset,
         (SELECT arg_max(parent_category_id, updated_at) FROM category_dim d
          WHERE d.sub_category_id = c.category_id AND timezone('UTC', d.updated_at) <= c.kafka_ts) AS parent
  FROM clicks c WHERE behavior = 'buy')
SELECT CASE parent WHEN 1 THEN '服饰鞋包' WHEN 2 THEN '家装家饰' WHEN 3 THEN '家电' WHEN 4 THEN '美妆'
                   WHEN 5 THEN '母婴' WHEN 6 THEN '3C数码' WHEN 7 THEN '运动户外' WHEN 8 THEN '食品'
                   ELSE '其他' END AS category_name, count(*) AS n
FROM joined GROUP BY 1
