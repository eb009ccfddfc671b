-- Adjacent warnings of a rack within 20 s with a rising average.
WITH r AS (SELECT DISTINCT * FROM rack_readings),
a AS (
  SELECT *, lag(reading_id) OVER w AS p_id, lag(kind) OVER w AS p_kind,
         lag(temperature) OVER w AS p_temp, lag(ts) OVER w AS p_ts
  FROM r WINDOW w AS (PARTITION BY rack_id ORDER BY ts, reading_id))
,
warn AS (
SELECT rack_id, p_id AS first_reading_id, reading_id AS second_reading_id,
       timezone('UTC', ts) AS ts, (p_temp + temperature) / 2 AS avg_temperature
FROM a
WHERE kind = 'temperature' AND p_kind = 'temperature' AND temperature > 100 AND p_temp > 100
  AND epoch_us(ts) - epoch_us(p_ts) < 10000000),
z AS (SELECT *, lag(first_reading_id) OVER q AS p_first, lag(ts) OVER q AS p_ts2,
             lag(avg_temperature) OVER q AS p_avg
      FROM warn WINDOW q AS (PARTITION BY rack_id ORDER BY ts, first_reading_id))
SELECT rack_id, p_first AS first_warning_reading_id, first_reading_id AS second_warning_reading_id, ts
FROM z WHERE p_first IS NOT NULL AND epoch_us(ts) - epoch_us(p_ts2) < 20000000 AND avg_temperature > p_avg
