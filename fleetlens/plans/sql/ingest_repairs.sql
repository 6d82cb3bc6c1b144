-- Distinct valid repair rows (readable time, non-negative duration) with the parsed time; NaN damage as NULL.
WITH p AS (
  SELECT *,
         CASE WHEN regexp_full_match(fix_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}')
              THEN try_strptime(fix_date, '%Y-%m-%d %H:%M') END AS fix_ts
  FROM fix_info
),
d AS (SELECT DISTINCT * FROM p WHERE fix_ts IS NOT NULL AND (work_duration IS NULL OR work_duration >= 0))
SELECT car_id, worker_id, fix_date, work_type,
       CASE WHEN isnan(destroy_degree) THEN NULL ELSE destroy_degree END AS destroy_degree,
       work_duration, fix_ts
FROM d
