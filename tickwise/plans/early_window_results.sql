-- Cumulative partial results at 2 minute boundaries inside 5 minute windows.
WITH t AS (SELECT DISTINCT reading_id, rack_id, temperature, epoch_us(ts) AS us FROM rack_readings
           WHERE kind = 'temperature'),
w AS (SELECT rack_id, us - us % 300000000 AS ws FROM t GROUP BY ALL),
b AS (SELECT rack_id, ws, unnest(list_distinct(list_append(
        CASE WHEN (ws - ws % 120000000 + 120000000) < ws + 300000000
             THEN range(ws - ws % 120000000 + 120000000, ws + 300000000, 120000000) ELSE [] END,
        ws + 300000000))) AS bd FROM w)
SELECT b.rack_id, make_timestamp(b.ws) AS window_start, make_timestamp(b.bd) AS boundary,
       b.bd = b.ws + 300000000 AS is_final, count(*) AS n, sum(t.temperature) AS sum_temp
FROM b JOIN t ON t.rack_id = b.rack_id AND t.us - t.us % 300000000 = b.ws AND t.us < b.bd
GROUP BY ALL
