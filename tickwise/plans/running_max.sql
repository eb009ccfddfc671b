-- Running max and sum of temperature per rack in arrival order.
WITH t AS (SELECT DISTINCT reading_id, rack_id, seq, temperature FROM rack_readings
           WHERE kind = 'temperature')
SELECT reading_id, rack_id, seq,
       max(temperature) OVER w AS running_max, sum(temperature) OVER w AS running_sum
FROM t WINDOW w AS (PARTITION BY rack_id ORDER BY seq ROWS UNBOUNDED PRECEDING)
