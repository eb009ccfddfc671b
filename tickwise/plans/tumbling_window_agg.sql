-- Temperature per rack and 5 s window, plus all racks together (rack_id null).
WITH t AS (
  SELECT DISTINCT reading_id, rack_id, temperature,
         make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000) AS window_start
  FROM rack_readings WHERE kind = 'temperature')
SELECT rack_id, window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS n,
       sum(temperature) AS sum_temp, max(temperature) AS max_temp, min(temperature) AS min_temp
FROM t GROUP BY rack_id, window_start
UNION ALL
SELECT NULL, window_start, window_start + INTERVAL 5 SECOND, count(*), sum(temperature),
       max(temperature), min(temperature)
FROM t GROUP BY window_start
