-- Per-car repair features over all repair rows; NaN is missing.
WITH r AS (
  SELECT car_id,
         CASE WHEN isnan(destroy_degree) THEN NULL ELSE destroy_degree END AS destroy_degree,
         work_duration
  FROM fix_info
)
SELECT car_id,
       avg(destroy_degree) AS destroy_degree_mean,
       median(destroy_degree) AS destroy_degree_median,
       CAST(count(destroy_degree) AS BIGINT) AS destroy_degree_count,
       CAST(coalesce(sum(work_duration), 0) AS BIGINT) AS work_duration_sum,
       avg(work_duration) AS work_duration_mean
FROM r
WHERE car_id IS NOT NULL
GROUP BY car_id
