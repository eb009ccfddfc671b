-- Open week and month candles re-dated to the trading day 2026-03-18.
WITH raw AS (SELECT DISTINCT * FROM quote_ticks),
v AS (
  SELECT msg_offset, feed AS source, security_id AS sec_code, trim(symbol, ' ') AS sec_name,
         CASE WHEN md_stream_id IN ('MD002', '010') THEN 'stock'
              WHEN md_stream_id IN ('MD001', '900') THEN 'index' ELSE 'other' END AS kind,
         make_timestamp(event_ms * 1000) AS ts,
         CAST(make_timestamp(event_ms * 1000) + INTERVAL 8 HOUR AS DATE) AS trade_date,
         pre_close_px::DECIMAL(18,4) AS pre_close, open_price::DECIMAL(18,4) AS open,
         high_price::DECIMAL(18,4) AS high, low_price::DECIMAL(18,4) AS low,
         trade_price::DECIMAL(18,4) AS price, trade_volume AS vol_day,
         total_value_traded AS amt_day, event_ms
  FROM raw
  WHERE event_ms IS NOT NULL AND security_id IS NOT NULL AND md_stream_id IS NOT NULL
    AND trade_price IS NOT NULL AND open_price <> 0 AND high_price <> 0 AND low_price <> 0
    AND close_px <> 0
    AND (event_ms + 28800000) % 86400000 > 34200000
    AND (event_ms + 28800000) % 86400000 < 54000000),
d AS (
  SELECT source, sec_code, trade_date,
         arg_max({'kind': kind, 'sec_name': sec_name, 'ts': ts, 'pre_close': pre_close,
                  'open': open, 'high': high, 'low': low, 'price': price, 'vol_day': vol_day,
                  'amt_day': amt_day}, (ts, -msg_offset)) AS t
  FROM v WHERE kind IN ('stock', 'index') GROUP BY ALL)
,
k AS (
SELECT 'day' AS k_type, source, sec_code, t.kind AS kind, trade_date, t.sec_name AS sec_name,
       t.pre_close AS pre_close, t.open AS open, t.high AS high, t.low AS low, t.price AS close,
       CASE WHEN t.vol_day IS NULL OR t.vol_day = 0 THEN 0::DECIMAL(18,2)
            ELSE (sign((t.amt_day) * (t.vol_day)) * floor((abs((t.amt_day)::HUGEINT * 200) + abs((t.vol_day)::HUGEINT)) / (2 * abs((t.vol_day)::HUGEINT))) / 100)::DECIMAL(18,2) END AS avg_price,
       t.vol_day AS vol, t.amt_day AS amt, t.ts AS updated_at
FROM d),
p AS (
  SELECT k.*, c.week_first_txdate, c.month_first_txdate FROM k JOIN trade_calendar c USING (trade_date)),
t AS (
  SELECT 'week' AS k_type2, week_first_txdate AS period_start, * FROM p
  UNION ALL
  SELECT 'month', month_first_txdate, * FROM p),
per AS (
  SELECT k_type2 AS k_type, source, sec_code, period_start,
         arg_max({'trade_date': trade_date, 'sec_name': sec_name, 'pre_close': pre_close,
                  'open': open, 'close': close, 'updated_at': updated_at}, trade_date) AS l,
         arg_min(open, trade_date) AS period_open, max(high) AS high, min(low) AS low,
         sum(vol) AS vol, sum(amt) AS amt
  FROM t GROUP BY ALL),
c AS (SELECT * FROM trade_calendar WHERE trade_date = DATE '2026-03-18')
SELECT k_type, source, sec_code, period_start,
       CASE WHEN (k_type = 'week' AND period_start BETWEEN c.week_first_txdate AND c.week_last_txdate)
              OR (k_type = 'month' AND period_start BETWEEN c.month_first_txdate AND c.month_last_txdate)
            THEN DATE '2026-03-18' ELSE l.trade_date END AS trade_date,
       l.close AS close
FROM per, c
