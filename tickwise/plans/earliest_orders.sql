-- The first three order events by (ts, order_id, status, amount).
SELECT row_number() OVER (ORDER BY ts, order_id, status, amount)::INTEGER AS rank,
       order_id, user_id, status, timezone('UTC', ts) AS ts
FROM order_events ORDER BY ts, order_id, status, amount LIMIT 3
