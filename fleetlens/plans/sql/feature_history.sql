-- Every car's repair and ride features over what was known at the start of each month.
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2025-04-01', DATE '2025-10-01', INTERVAL 1 MONTH)) AS DATE) AS snapshot_date),
cars AS (
  SELECT 'train' AS car_set, car_id FROM car_train
  UNION ALL SELECT 'test', car_id FROM car_test
  UNION ALL SELECT 'model_test', car_id FROM model_test
),
r AS (
  SELECT car_id, snapshot_date,
         CASE WHEN isnan(destroy_degree) THEN NULL ELSE destroy_degree END AS destroy_degree,
         work_duration
  FROM fix_info JOIN days
    ON regexp_full_match(fix_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}') AND try_strptime(fix_date, '%Y-%m-%d %H:%M') < snapshot_date
),
fixes AS (
  SELECT car_id, snapshot_date,
         avg(destroy_degree) AS destroy_degree_mean,
         median(destroy_degree) AS destroy_degree_median,
         CAST(count(destroy_degree) AS BIGINT) AS destroy_degree_count,
         CAST(coalesce(sum(work_duration), 0) AS BIGINT) AS work_duration_sum,
         avg(work_duration) AS work_duration_mean
  FROM r GROUP BY car_id, snapshot_date
),
kept AS (
  SELECT car_id, snapshot_date,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         ride_duration, ride_cost,
         CASE WHEN isnan(speed_avg) THEN NULL ELSE speed_avg END AS speed_avg,
         CASE WHEN isnan(speed_max) THEN NULL ELSE speed_max END AS speed_max,
         stop_times, distance, refueling
  FROM rides_info JOIN days ON ingested_at < snapshot_date
  WHERE ride_duration < 300 AND ride_cost < 4000 AND distance < 7000
    AND NOT isnan(ride_cost) AND NOT isnan(distance)
),
rides AS (
  SELECT car_id, snapshot_date,
         avg(rating) AS rating_mean, median(rating) AS rating_median,
         avg(ride_duration) AS ride_duration_mean,
         median(CAST(ride_duration AS DOUBLE)) AS ride_duration_median,
         CAST(coalesce(sum(ride_duration), 0) AS BIGINT) AS ride_duration_sum,
         avg(ride_cost) AS ride_cost_mean, median(ride_cost) AS ride_cost_median,
         avg(speed_avg) AS speed_avg_mean, median(speed_avg) AS speed_avg_median,
         avg(speed_max) AS speed_max_mean, median(speed_max) AS speed_max_median,
         avg(stop_times) AS stop_times_mean,
         median(CAST(stop_times AS DOUBLE)) AS stop_times_median,
         CAST(coalesce(sum(stop_times), 0) AS BIGINT) AS stop_times_sum,
         avg(distance) AS distance_mean, median(distance) AS distance_median,
         CAST(coalesce(sum(distance), 0) AS DOUBLE) AS distance_sum,
         CAST(coalesce(sum(refueling), 0) AS BIGINT) AS refueling_sum
  FROM kept GROUP BY car_id, snapshot_date
)
SELECT car_set, c.car_id, d.snapshot_date, f.* EXCLUDE (car_id, snapshot_date), r.* EXCLUDE (car_id, snapshot_date)
FROM cars c CROSS JOIN days d
LEFT JOIN fixes f ON f.car_id = c.car_id AND f.snapshot_date = d.snapshot_date
LEFT JOIN rides r ON r.car_id = c.car_id AND r.snapshot_date = d.snapshot_date
