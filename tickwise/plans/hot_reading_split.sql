-- Temperature readings tagged hot (at least 100) or normal.
SELECT DISTINCT reading_id, rack_id, temperature,
       CASE WHEN temperature >= 100 THEN 'hot' ELSE 'normal' END AS branch
FROM rack_readings WHERE kind = 'temperature'
