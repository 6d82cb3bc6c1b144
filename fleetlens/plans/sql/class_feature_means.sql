-- Mean of every training feature per non-null class, with the cars having a value.
WITH r AS (
  SELECT car_id,
         CASE WHEN isnan(destroy_degree) THEN NULL ELSE destroy_degree END AS destroy_degree,
         work_duration
  FROM fix_info
),
fixes AS (
  SELECT car_id,
         avg(destroy_degree) AS destroy_degree_mean,
         median(destroy_degree) AS destroy_degree_median,
         CAST(count(destroy_degree) AS DOUBLE) AS destroy_degree_count,
         CAST(coalesce(sum(work_duration), 0) AS DOUBLE) AS work_duration_sum,
         avg(work_duration) AS work_duration_mean
  FROM r GROUP BY car_id
),
kept AS (
  SELECT car_id,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         ride_duration, ride_cost,
         CASE WHEN isnan(speed_avg) THEN NULL ELSE speed_avg END AS speed_avg,
         CASE WHEN isnan(speed_max) THEN NULL ELSE speed_max END AS speed_max,
         stop_times, distance, refueling
  FROM rides_info
  WHERE ride_duration < 300 AND ride_cost < 4000 AND distance < 7000
    AND NOT isnan(ride_cost) AND NOT isnan(distance)
),
rides AS (
  SELECT car_id,
         avg(rating) AS rating_mean, median(rating) AS rating_median,
         avg(ride_duration) AS ride_duration_mean,
         median(CAST(ride_duration AS DOUBLE)) AS ride_duration_median,
         CAST(coalesce(sum(ride_duration), 0) AS DOUBLE) AS ride_duration_sum,
         avg(ride_cost) AS ride_cost_mean, median(ride_cost) AS ride_cost_median,
         avg(speed_avg) AS speed_avg_mean, median(speed_avg) AS speed_avg_median,
         avg(speed_max) AS speed_max_mean, median(speed_max) AS speed_max_median,
         avg(stop_times) AS stop_times_mean,
         median(CAST(stop_times AS DOUBLE)) AS stop_times_median,
         CAST(coalesce(sum(stop_times), 0) AS DOUBLE) AS stop_times_sum,
         avg(distance) AS distance_mean, median(distance) AS distance_median,
         CAST(coalesce(sum(distance), 0) AS DOUBLE) AS distance_sum,
         CAST(coalesce(sum(refueling), 0) AS DOUBLE) AS refueling_sum
  FROM kept GROUP BY car_id
),
feats AS (
  SELECT c.target_class, f.* EXCLUDE (car_id), r.* EXCLUDE (car_id)
  FROM car_train c LEFT JOIN fixes f ON f.car_id = c.car_id LEFT JOIN rides r ON r.car_id = c.car_id
  WHERE c.target_class IS NOT NULL
),
long AS (SELECT * FROM feats UNPIVOT INCLUDE NULLS (value FOR feature IN (destroy_degree_mean, destroy_degree_median, destroy_degree_count, work_duration_sum, work_duration_mean, rating_mean, rating_median, ride_duration_mean, ride_duration_median, ride_duration_sum, ride_cost_mean, ride_cost_median, speed_avg_mean, speed_avg_median, speed_max_mean, speed_max_median, stop_times_mean, stop_times_median, stop_times_sum, distance_mean, distance_median, distance_sum, refueling_sum)))
SELECT target_class, feature, CAST(count(value) AS BIGINT) AS cars, avg(value) AS mean
FROM long GROUP BY target_class, feature
