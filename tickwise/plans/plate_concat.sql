-- Each camera's plates per local day joined with '#', with the first pass.
WITH p AS (SELECT DISTINCT * FROM camera_passes
           WHERE regexp_full_match(photo_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
t AS (SELECT *, strptime(photo_at, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS instant FROM p)
SELECT device_id, CAST(instant + INTERVAL 8 HOUR AS DATE) AS local_date,
       arg_min(pass_id, (instant, pass_id)) AS first_pass_id,
       arg_min(photo_at, (instant, pass_id)) AS first_photo_at,
       coalesce(string_agg(car_no, '#' ORDER BY instant, pass_id), '') AS plates
FROM t GROUP BY ALL
