-- Temperature and power readings of one rack in the same 5 s window.
WITH r AS (SELECT DISTINCT * FROM rack_readings),
t AS (SELECT reading_id, rack_id, temperature,
             make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000) AS w
      FROM r WHERE kind = 'temperature'),
p AS (SELECT reading_id, rack_id, voltage,
             make_timestamp(epoch_us(ts) - epoch_us(ts) % 5000000) AS w
      FROM r WHERE kind = 'power')
SELECT t.rack_id, t.w AS window_start, t.reading_id AS temp_reading_id,
       p.reading_id AS power_reading_id, t.temperature, p.voltage
FROM t JOIN p ON t.rack_id = p.rack_id AND t.w = p.w
