-- Created orders paired with their first payment within 15 minutes, or timed out.
WITH c AS (
  SELECT order_id, min(ts) AS create_ts, arg_min(user_id, (ts, user_id)) AS user_id
  FROM order_events WHERE status = 'create' GROUP BY order_id),
p AS (
  SELECT c.order_id, min(o.ts) AS pay
  FROM c JOIN order_events o ON o.order_id = c.order_id AND o.status = 'pay' AND o.ts >= c.create_ts
  GROUP BY c.order_id)
SELECT c.order_id, c.user_id, timezone('UTC', c.create_ts) AS create_ts,
       CASE WHEN p.pay < c.create_ts + INTERVAL 15 MINUTE THEN timezone('UTC', p.pay) END AS pay_ts,
       CASE WHEN p.pay IS NULL OR p.pay >= c.create_ts + INTERVAL 15 MINUTE
            THEN timezone('UTC', c.create_ts + INTERVAL 15 MINUTE) END AS timeout_ts,
       CASE WHEN p.pay < c.create_ts + INTERVAL 15 MINUTE THEN 'paid' ELSE 'timeout' END AS status
FROM c LEFT JOIN p USING (order_id)
