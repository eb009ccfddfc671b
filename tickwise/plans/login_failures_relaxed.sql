-- Each failed login with the account's next failed login within 2 s.
WITH f AS (SELECT *, lead(event_id) OVER w AS n_id, lead(ts) OVER w AS n_ts
           FROM account_events WHERE kind = 'login' AND status = 'fail'
           WINDOW w AS (PARTITION BY account_id ORDER BY ts, seq))
SELECT account_id, event_id AS first_event_id, n_id AS second_event_id,
       timezone('UTC', ts) AS first_ts, timezone('UTC', n_ts) AS second_ts
FROM f WHERE n_id IS NOT NULL AND epoch_us(n_ts) - epoch_us(ts) < 2000000
