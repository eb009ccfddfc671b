-- Five flagged messages of one account within 10 s, overlapping matches.
WITH f AS (SELECT *, list(event_id) OVER w AS ids, last_value(ts) OVER w AS l_ts,
                  count(*) OVER w AS k, last_value(event_id) OVER w AS l_id
           FROM account_events WHERE kind = 'message' AND detail = 'TMD'
           WINDOW w AS (PARTITION BY account_id ORDER BY ts, seq ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING))
SELECT account_id, event_id AS first_event_id, l_id AS last_event_id, ids AS event_ids,
       timezone('UTC', ts) AS first_ts, timezone('UTC', l_ts) AS last_ts
FROM f WHERE k = 5 AND epoch_us(l_ts) - epoch_us(ts) < 10000000
