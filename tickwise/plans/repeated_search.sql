-- The same trimmed search term twice in a row per account.
WITH s AS (
  SELECT account_id, event_id, trim(detail) AS term,
         lag(event_id) OVER w AS p_id, lag(trim(detail)) OVER w AS p_term
  FROM account_events WHERE kind = 'search'
  WINDOW w AS (PARTITION BY account_id ORDER BY ts, seq))
SELECT account_id, p_id AS first_event_id, event_id AS second_event_id, term
FROM s WHERE term IS NOT NULL AND term = p_term
