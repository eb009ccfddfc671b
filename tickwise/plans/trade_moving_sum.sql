-- Each trade plus the account's previous trade.
SELECT event_id, account_id,
       sum(amount) OVER (PARTITION BY account_id ORDER BY ts, seq
                         ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS moving_sum
FROM account_events WHERE kind = 'trade'
