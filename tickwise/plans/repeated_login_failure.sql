-- A failed login directly followed by another failed login of the account within 2 s.
WITH l AS (
  SELECT *, lag(event_id) OVER w AS p_id, lag(status) OVER w AS p_status, lag(ts) OVER w AS p_ts
  FROM account_events WHERE kind = 'login'
  WINDOW w AS (PARTITION BY account_id ORDER BY ts, seq))
SELECT account_id, p_id AS first_event_id, event_id AS second_event_id,
       timezone('UTC', p_ts) AS first_ts, timezone('UTC', ts) AS second_ts, ip AS second_ip
FROM l
WHERE status = 'fail' AND p_status = 'fail' AND epoch_us(ts) - epoch_us(p_ts) < 2000000
