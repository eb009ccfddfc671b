-- Two-second amplitude flags that follow another flag of the stock within 60 s.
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
w AS (SELECT source, sec_code, pre_close,
             make_timestamp((event_ms - event_ms % 2000) * 1000) AS window_start,
             max(high) AS hi, min(low) AS lo
      FROM v WHERE kind = 'stock' GROUP BY ALL),
f AS (SELECT *, CASE WHEN pre_close <> 0 THEN (sign(((hi - lo) * 10000)::HUGEINT) * sign((pre_close * 10000)::HUGEINT) * floor((abs(((hi - lo) * 10000)::HUGEINT * 200) + abs((pre_close * 10000)::HUGEINT)) / (2 * abs((pre_close * 10000)::HUGEINT))) / 100)::DECIMAL(18,2) END AS amplitude
      FROM w),
g AS (SELECT *, lag(window_start) OVER q AS first_window
      FROM f WHERE amplitude > 0.05
      WINDOW q AS (PARTITION BY source, sec_code ORDER BY window_start, pre_close))
SELECT source, sec_code, window_start, first_window, pre_close, amplitude
FROM g WHERE first_window IS NOT NULL AND epoch_us(window_start) - epoch_us(first_window) < 60000000
