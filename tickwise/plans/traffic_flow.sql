-- Vehicles and passes per camera in 30 minute windows of the local photo time.
WITH p AS (
  SELECT DISTINCT * FROM camera_passes
  WHERE regexp_full_match(photo_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
t AS (SELECT device_id, num,
             epoch_us(strptime(photo_at, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR) AS us FROM p)
SELECT device_id, make_timestamp(us - us % 1800000000) AS window_start,
       sum(num) AS vehicles, count(*) AS passes
FROM t GROUP BY ALL
