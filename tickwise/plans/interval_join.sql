-- Temperature readings with the rack's power readings within 5 s either side.
WITH r AS (SELECT DISTINCT * FROM rack_readings)
SELECT t.rack_id, t.reading_id AS temp_reading_id, p.reading_id AS power_reading_id,
       timezone('UTC', t.ts) AS temp_ts, timezone('UTC', p.ts) AS power_ts
FROM r t JOIN r p ON t.rack_id = p.rack_id
WHERE t.kind = 'temperature' AND p.kind = 'power'
  AND p.ts BETWEEN t.ts - INTERVAL 5 SECOND AND t.ts + INTERVAL 5 SECOND
