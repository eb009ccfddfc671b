-- Per reading, the rack's readings alive under a 10 s time-to-live from arrival.
WITH t AS (SELECT DISTINCT * FROM rack_readings WHERE kind = 'temperature')
SELECT r.reading_id, r.rack_id, count(*) AS n_alive, max(o.temperature) AS max_temp
FROM t r JOIN t o ON o.rack_id = r.rack_id AND o.seq <= r.seq
  AND o.arrival_ts > r.arrival_ts - INTERVAL 10 SECOND AND o.arrival_ts <= r.arrival_ts
GROUP BY r.reading_id, r.rack_id
