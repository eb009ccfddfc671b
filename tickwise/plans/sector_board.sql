-- Ten newest recent sector minute bars.
WITH RECURSIVE raw AS (SELECT DISTINCT * FROM quote_ticks),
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
  FROM v WHERE kind = 'stock' AND source = 'sse' GROUP BY ALL),
sb AS (
SELECT window_start, source, sec_code, t.sec_name AS sec_name, t.trade_date AS trade_date,
       t.ts AS ts, t.pre_close AS pre_close, t.open AS open, t.high AS high, t.low AS low,
       t.price AS close,
       CASE WHEN row_number() OVER w = 1 THEN 0 ELSE t.vol_day - lag(t.vol_day) OVER w END AS vol,
       CASE WHEN row_number() OVER w = 1 THEN 0 ELSE t.amt_day - lag(t.amt_day) OVER w END AS amt,
       t.vol_day AS vol_day, t.amt_day AS amt_day, strftime(t.ts + INTERVAL 8 HOUR, '%Y%m%d%H%M%S')::BIGINT AS trade_time
FROM b WINDOW w AS (PARTITION BY source, sec_code, t.trade_date ORDER BY window_start)),
mem AS (
  SELECT sector_code, sec_code, max(sector_name) AS sector_name, max(nego_cap) AS nego_cap,
         max(max(pre_sector_nego_cap)) OVER (PARTITION BY sector_code) AS base
  FROM sector_members WHERE sec_abbr = 'ss' AND nego_cap IS NOT NULL
  GROUP BY sector_code, sec_code),
pw AS (
  SELECT m.sector_code, sb.window_start, max(m.sector_name) AS sector_name,
         max(sb.trade_date) AS trade_date, max(sb.ts) AS ts,
         sum(round(sb.open * m.nego_cap, 2)) AS cap_open, sum(round(sb.close * m.nego_cap, 2)) AS cap_close,
         max(m.base) AS base, sum(sb.vol_day) AS vol_day, sum(sb.amt_day) AS amt_day
  FROM sb JOIN mem m USING (sec_code) GROUP BY m.sector_code, sb.window_start),
de AS (
  SELECT sector_code, trade_date, arg_max(cap_close, window_start) AS cap_last, max(base) AS base,
         row_number() OVER (PARTITION BY sector_code ORDER BY trade_date) AS rn
  FROM pw GROUP BY sector_code, trade_date),
rec(sector_code, rn, trade_date, pre_cents, prior) AS (
  SELECT sector_code, rn, trade_date, 100000::HUGEINT, (base * 100)::HUGEINT FROM de WHERE rn = 1
  UNION ALL
  SELECT d.sector_code, d.rn, d.trade_date,
         CASE WHEN e.level > 0 THEN e.level ELSE e.pre_cents END,
         CASE WHEN e.level > 0 THEN e.cap ELSE e.prior END
  FROM (SELECT p.sector_code, p.rn, p.pre_cents, p.prior, (prev.cap_last * 100)::HUGEINT AS cap,
               (p.pre_cents * (prev.cap_last * 100)::HUGEINT * 2 + p.prior) // (2 * p.prior) AS level
        FROM rec p JOIN de prev ON prev.sector_code = p.sector_code AND prev.rn = p.rn) e
  JOIN de d ON d.sector_code = e.sector_code AND d.rn = e.rn + 1),
lv AS (
  SELECT pw.*, rec.pre_cents,
         (rec.pre_cents * (cap_open * 100)::HUGEINT * 2 + rec.prior) // (2 * rec.prior) AS open_c,
         (rec.pre_cents * (cap_close * 100)::HUGEINT * 2 + rec.prior) // (2 * rec.prior) AS close_c
  FROM pw JOIN rec USING (sector_code, trade_date)),
lv2 AS (
  SELECT *, CASE WHEN open_c < 1000000000000000000 THEN (open_c::DECIMAL(38,0) * 0.01::DECIMAL(3,2))::DECIMAL(18,2) END AS open,
         CASE WHEN close_c < 1000000000000000000 THEN (close_c::DECIMAL(38,0) * 0.01::DECIMAL(3,2))::DECIMAL(18,2) END AS close
  FROM lv),
sbars AS (
SELECT window_start, sector_code, sector_name, trade_date, ts,
       (pre_cents::DECIMAL(38,0) * 0.01::DECIMAL(3,2))::DECIMAL(18,2) AS pre_close, open,
       max(greatest(open, close)) OVER w AS high, min(least(open, close)) OVER w AS low, close,
       CASE WHEN row_number() OVER w = 1 THEN 0 ELSE vol_day - lag(vol_day) OVER w END::BIGINT AS vol,
       CASE WHEN row_number() OVER w = 1 THEN 0 ELSE amt_day - lag(amt_day) OVER w END::BIGINT AS amt,
       vol_day::BIGINT AS vol_day, amt_day::BIGINT AS amt_day,
       strftime(ts + INTERVAL 8 HOUR, '%Y%m%d%H%M%S')::BIGINT AS trade_time
FROM lv2 WINDOW w AS (PARTITION BY sector_code, trade_date ORDER BY window_start
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT rank::INTEGER AS rank, sector_code, sector_name, trade_time, open, high, low, close, vol, amt
FROM (SELECT *, row_number() OVER (ORDER BY trade_time DESC, sector_code DESC) AS rank FROM sbars
      WHERE ts > TIMESTAMP '2026-03-20 07:00:00' - INTERVAL 20 DAY AND ts <= TIMESTAMP '2026-03-20 07:00:00')
WHERE rank <= 10
