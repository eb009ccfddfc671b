-- At every second reading of a rack, the sum of its readings so far.
WITH t AS (SELECT DISTINCT reading_id, rack_id, seq, temperature FROM rack_readings
           WHERE kind = 'temperature'),
n AS (SELECT *, row_number() OVER w AS position, sum(temperature) OVER w AS sum_temp
      FROM t WINDOW w AS (PARTITION BY rack_id ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT rack_id, position, reading_id, sum_temp FROM n WHERE position % 2 = 0
