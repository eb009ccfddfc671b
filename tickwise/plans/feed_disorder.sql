-- Delay of quotes behind the newest earlier message of their feed, per trading day.
WITH m AS (SELECT DISTINCT feed, arrival_ts, msg_offset, event_ms FROM quote_ticks WHERE event_ms IS NOT NULL),
b AS (
  SELECT feed, CAST(make_timestamp(event_ms * 1000) + INTERVAL 8 HOUR AS DATE) AS trade_date,
         greatest(coalesce(max(event_ms) OVER (PARTITION BY feed ORDER BY arrival_ts, msg_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - event_ms, 0), 0) AS behind
  FROM m)
SELECT feed, trade_date, count(*) AS messages, count(*) FILTER (behind > 0) AS disordered,
       count(*) FILTER (behind > 2000) AS beyond_allowance,
       quantile_disc(behind, 0.99) AS p99_behind_ms, max(behind) AS max_behind_ms
FROM b GROUP BY feed, trade_date
