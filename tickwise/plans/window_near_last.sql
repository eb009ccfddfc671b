-- Window readings not four or more below the window's last reading.
WITH t AS (SELECT DISTINCT * FROM rack_readings WHERE kind = 'temperature'),
x AS (SELECT *, make_timestamp(epoch_us(ts) - epoch_us(ts) % 10000000) AS window_start FROM t),
l AS (SELECT rack_id, window_start, arg_max({'t': temperature}, seq).t AS last_t FROM x GROUP BY ALL)
SELECT rack_id, window_start,
       coalesce(list(reading_id ORDER BY seq) FILTER (WHERE NOT coalesce(last_t - temperature >= 4, false)), []) AS reading_ids
FROM x JOIN l USING (rack_id, window_start) GROUP BY ALL
