-- Per stock and day, price and day-total extremes; the first ten by code.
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
b AS (
  SELECT source, sec_code, make_timestamp((event_ms - event_ms % 60000) * 1000) AS window_start,
         arg_max({'sec_name': sec_name, 'trade_date': trade_date, 'ts': ts, 'pre_close': pre_close,
                  'open': open, 'high': high, 'low': low, 'price': price, 'vol_day': vol_day,
                  'amt_day': amt_day}, (ts, -msg_offset)) AS t
  FROM v WHERE kind = 'stock'  GROUP BY ALL),
bars AS (
  SELECT window_start, source, sec_code, t.sec_name AS sec_name, t.trade_date AS trade_date,
         t.ts AS ts, t.pre_close AS pre_close, t.open AS open, t.high AS high, t.low AS low,
         t.price AS close,
         CASE WHEN row_number() OVER w = 1 THEN 0 ELSE t.vol_day - lag(t.vol_day) OVER w END AS vol,
         CASE WHEN row_number() OVER w = 1 THEN 0 ELSE t.amt_day - lag(t.amt_day) OVER w END AS amt,
         t.vol_day AS vol_day, t.amt_day AS amt_day,
         strftime(t.ts + INTERVAL 8 HOUR, '%Y%m%d%H%M%S')::BIGINT AS trade_time
  FROM b WINDOW w AS (PARTITION BY source, sec_code, t.trade_date ORDER BY window_start))
SELECT source, sec_code, trade_date, max(high) AS max_high, min(low) AS min_low,
       max(vol_day) AS max_vol_day, min(vol_day) AS min_vol_day,
       max(amt_day) AS max_amt_day, min(amt_day) AS min_amt_day
FROM bars GROUP BY ALL ORDER BY sec_code, source, trade_date LIMIT 10
