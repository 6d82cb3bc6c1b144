-- Per-car ride features over plausible rides (duration < 300, cost < 4000,
-- distance < 7000, all present); NaN is missing; sums over nothing are 0.
WITH kept AS (
  SELECT car_id,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         ride_duration,
         ride_cost,
         CASE WHEN isnan(speed_avg) THEN NULL ELSE speed_avg END AS speed_avg,
         CASE WHEN isnan(speed_max) THEN NULL ELSE speed_max END AS speed_max,
         stop_times,
         distance,
         refueling
  FROM rides_info
  WHERE ride_duration < 300 AND ride_cost < 4000 AND distance < 7000
    AND NOT isnan(ride_cost) AND NOT isnan(distance)
)
SELECT car_id,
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
FROM kept
GROUP BY car_id
