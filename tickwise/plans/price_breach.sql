-- Consecutive breaching prices of one goods id within one minute.
WITH b AS (SELECT p.*, l.limit_price FROM goods_prices p JOIN goods_limits l USING (name)
           WHERE p.price > l.limit_price),
n AS (SELECT *, lead(ts) OVER w AS n_ts, lead(price) OVER w AS n_price
      FROM b WINDOW w AS (PARTITION BY goods_id ORDER BY ts, price))
SELECT goods_id, name, timezone('UTC', ts) AS first_ts, timezone('UTC', n_ts) AS second_ts,
       price AS first_price, n_price AS second_price, limit_price
FROM n WHERE n_ts IS NOT NULL AND epoch_us(n_ts) - epoch_us(ts) < 60000000
