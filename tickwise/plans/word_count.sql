-- Space-separated tokens of message texts with their counts.
WITH t AS (
  SELECT unnest(string_split(detail, ' ')) AS token
  FROM account_events WHERE kind = 'message' AND detail IS NOT NULL)
SELECT token, count(*) AS n FROM t WHERE token <> '' GROUP BY token
