-- Both kinds' reading ids per rack and 5 s window.
WITH r AS (SELECT DISTINCT * FROM rack_readings), x AS (SELECT *, make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000) AS window_start FROM r)
SELECT rack_id, window_start,
       coalesce(list(reading_id ORDER BY ts, seq) FILTER (WHERE kind = 'temperature'), []) AS temp_ids,
       coalesce(list(reading_id ORDER BY ts, seq) FILTER (WHERE kind = 'power'), []) AS power_ids
FROM x WHERE kind IN ('temperature', 'power') GROUP BY ALL
