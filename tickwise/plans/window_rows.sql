-- Each 5 s window's readings ordered by (ts, seq).
WITH t AS (SELECT DISTINCT * FROM rack_readings WHERE kind = 'temperature')
SELECT rack_id, make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000) AS window_start, make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000) + INTERVAL 5 SECOND AS window_end,
       list(reading_id ORDER BY ts, seq) AS reading_ids, list(temperature ORDER BY ts, seq) AS temps
FROM t GROUP BY ALL
