-- Temperature and power readings mapped to one measure stream, repeated rows kept.
SELECT reading_id, rack_id, 'temperature' AS measure, temperature AS value,
       timezone('UTC', ts) AS ts
FROM rack_readings WHERE kind = 'temperature'
UNION ALL
SELECT reading_id, rack_id, 'voltage', voltage, timezone('UTC', ts)
FROM rack_readings WHERE kind = 'power'
