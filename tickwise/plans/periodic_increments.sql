-- Readings per report slice of 10 s arrival windows with 3 s reports.
WITH t AS (SELECT DISTINCT * FROM rack_readings WHERE kind = 'temperature'),
x AS (SELECT temperature, epoch_us(arrival_ts) AS us FROM t),
y AS (SELECT temperature, us - us % 10000000 AS ws,
             least(us - us % 3000000 + 3000000, us - us % 10000000 + 10000000) AS b FROM x)
SELECT make_timestamp(ws) AS window_start, make_timestamp(b) AS boundary, count(*) AS n,
       sum(temperature) AS sum_temp
FROM y GROUP BY ALL
