-- Failed logins whose failure counter is above eight.
SELECT event_id, account_id, ip, attempts, timezone('UTC', ts) AS ts
FROM account_events
WHERE kind = 'login' AND status = 'fail' AND attempts > 8
