-- Sum per rack and 3 s window, then the largest rack sum and the rack count per window.
WITH t AS (
  SELECT DISTINCT reading_id, rack_id, temperature,
         make_timestamp(epoch_us(ts) - epoch_us(ts) % 3000000) AS window_start
  FROM rack_readings WHERE kind = 'temperature'),
s AS (SELECT rack_id, window_start, sum(temperature) AS s FROM t GROUP BY ALL)
SELECT window_start, max(s) AS max_sum, count(*) AS racks FROM s GROUP BY window_start
