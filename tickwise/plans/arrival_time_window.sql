-- Readings per rack in 5 s windows of arrival time.
WITH t AS (
  SELECT DISTINCT reading_id, rack_id, temperature,
         make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 5000000) AS window_start
  FROM rack_readings WHERE kind = 'temperature')
SELECT rack_id, window_start, count(*) AS n, sum(temperature) AS sum_temp FROM t GROUP BY ALL
