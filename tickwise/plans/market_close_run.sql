-- Per exchange and day: rows of the written tables, moves, totals and the top stock.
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
c AS (
  SELECT source, trade_date, sec_code, arg_max({'pre_close': pre_close, 'close': price, 'vol': vol_day,
         'amt': amt_day}, (ts, -msg_offset)) AS d, count(*) AS ticks, count(DISTINCT event_ms // 60000) AS bars
  FROM v WHERE kind = 'stock' GROUP BY ALL)
SELECT source, trade_date, sum(ticks)::BIGINT AS ticks, sum(bars)::BIGINT AS bars, count(*) AS stocks,
       count(*) FILTER (d.pre_close <> 0 AND d.close > d.pre_close) AS risers,
       count(*) FILTER (d.pre_close <> 0 AND d.close < d.pre_close) AS fallers,
       count(*) FILTER (d.pre_close <> 0 AND d.close = d.pre_close) AS unchanged,
       coalesce(sum(d.vol), 0)::BIGINT AS vol, coalesce(sum(d.amt), 0)::BIGINT AS amt,
       first(sec_code ORDER BY d.amt DESC NULLS LAST, sec_code) AS top_code
FROM c GROUP BY source, trade_date
