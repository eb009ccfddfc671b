-- Each order's statuses folded into a growing text from the seed 'default'.
SELECT order_id, row_number() OVER w::INTEGER AS step,
       'default-' || string_agg(status, '-') OVER (w ROWS UNBOUNDED PRECEDING) AS history
FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts, status)
