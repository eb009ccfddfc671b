-- Window totals so far at each even count, and the full total at the window end.
WITH p AS (SELECT DISTINCT * FROM camera_passes
           WHERE regexp_full_match(photo_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
t AS (SELECT *, epoch_us(strptime(photo_at, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR) AS us FROM p),
x AS (SELECT *, make_timestamp(us - us % 5000000) AS window_start,
             sum(num) OVER (PARTITION BY device_id, us - us % 5000000 ORDER BY us, pass_id
                            ROWS UNBOUNDED PRECEDING) AS total FROM t)
SELECT device_id, window_start, pass_id AS at_pass_id, false AS is_final, total::BIGINT AS total
FROM x WHERE num % 2 = 0
UNION ALL
SELECT device_id, window_start, arg_max(pass_id, (us, pass_id)), true, sum(num)::BIGINT
FROM x GROUP BY device_id, window_start
