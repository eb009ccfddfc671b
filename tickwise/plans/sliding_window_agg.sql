-- Temperature per rack over 5 s windows sliding by 1 s.
WITH t AS (
  SELECT DISTINCT reading_id, rack_id, temperature, epoch_us(ts) AS us
  FROM rack_readings WHERE kind = 'temperature'),
w AS (
  SELECT rack_id, temperature, make_timestamp(us - us % 1000000 - k * 1000000) AS window_start
  FROM t, range(0, 5) r(k))
SELECT rack_id, window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS n,
       max(temperature) AS max_temp
FROM w GROUP BY rack_id, window_start
