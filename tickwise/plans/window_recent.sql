-- Readings within 5 s of each 10 s window's newest reading.
WITH t AS (SELECT DISTINCT * FROM rack_readings WHERE kind = 'temperature'),
x AS (SELECT *, make_timestamp(epoch_us(ts) - epoch_us(ts) % 10000000) AS window_start FROM t),
m AS (SELECT rack_id, window_start, max(ts) AS m FROM x GROUP BY ALL)
SELECT rack_id, window_start,
       coalesce(list(reading_id ORDER BY ts, seq) FILTER (WHERE ts > m - INTERVAL 5 SECOND), []) AS reading_ids
FROM x JOIN m USING (rack_id, window_start) GROUP BY ALL
