-- The last four readings by arrival of each 10 s window.
WITH t AS (SELECT DISTINCT * FROM rack_readings WHERE kind = 'temperature')
SELECT rack_id, window_start, list(reading_id ORDER BY seq) AS reading_ids FROM (
  SELECT *, make_timestamp(epoch_us(ts) - epoch_us(ts) % 10000000) AS window_start,
         row_number() OVER (PARTITION BY rack_id, make_timestamp(epoch_us(ts) - epoch_us(ts) % 10000000) ORDER BY seq DESC) AS k FROM t)
WHERE k <= 4 GROUP BY ALL
