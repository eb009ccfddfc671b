-- Per camera and 10 s window, passes without num 5, then also without num 9.
WITH p AS (SELECT DISTINCT * FROM camera_passes
           WHERE regexp_full_match(photo_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
t AS (SELECT *, epoch_us(strptime(photo_at, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR) AS us FROM p)
SELECT device_id, make_timestamp(us - us % 10000000) AS window_start,
       coalesce(list(pass_id ORDER BY us, pass_id) FILTER (WHERE num <> 5), []) AS emitted,
       coalesce(list(pass_id ORDER BY us, pass_id) FILTER (WHERE num <> 5 AND num <> 9), []) AS retained
FROM t GROUP BY ALL
