-- Every run of successive failed logins closed by a login with failure counter 8.
WITH l AS (
  SELECT *, coalesce(attempts = 8, false) AS stop FROM account_events WHERE kind = 'login'),
s AS (
  SELECT *, coalesce(sum(stop::INTEGER) OVER (PARTITION BY account_id ORDER BY ts, seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg FROM l),
stops AS (SELECT account_id, seg, event_id AS stop_event_id FROM s WHERE stop),
f AS (
  SELECT account_id, seg, event_id,
         row_number() OVER (PARTITION BY account_id, seg ORDER BY ts, seq) AS fpos
  FROM s WHERE status = 'fail' AND NOT stop)
SELECT a.account_id, a.event_id AS first_event_id, b.event_id AS last_event_id,
       (b.fpos - a.fpos + 1)::INTEGER AS n_rows, st.stop_event_id
FROM f a JOIN f b ON a.account_id = b.account_id AND a.seg = b.seg AND b.fpos >= a.fpos
JOIN stops st ON st.account_id = a.account_id AND st.seg = a.seg
