-- Temperature and power readings merged, repeated rows kept.
SELECT reading_id, rack_id, kind, temperature, voltage, timezone('UTC', ts) AS ts
FROM rack_readings WHERE kind = 'temperature'
UNION ALL
SELECT reading_id, rack_id, kind, temperature, voltage, timezone('UTC', ts)
FROM rack_readings WHERE kind = 'power'
