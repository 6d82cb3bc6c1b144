-- Exact summary of every numeric ride column over all rides.
WITH long AS (
  SELECT 'rating' AS column_name, CASE WHEN isnan(CAST(rating AS DOUBLE)) THEN NULL ELSE CAST(rating AS DOUBLE) END AS value FROM rides_info
  UNION ALL SELECT 'ride_duration' AS column_name, CASE WHEN isnan(CAST(ride_duration AS DOUBLE)) THEN NULL ELSE CAST(ride_duration AS DOUBLE) END AS value FROM rides_info
  UNION ALL SELECT 'ride_cost' AS column_name, CASE WHEN isnan(CAST(ride_cost AS DOUBLE)) THEN NULL ELSE CAST(ride_cost AS DOUBLE) END AS value FROM rides_info
  UNION ALL SELECT 'speed_avg' AS column_name, CASE WHEN isnan(CAST(speed_avg AS DOUBLE)) THEN NULL ELSE CAST(speed_avg AS DOUBLE) END AS value FROM rides_info
  UNION ALL SELECT 'speed_max' AS column_name, CASE WHEN isnan(CAST(speed_max AS DOUBLE)) THEN NULL ELSE CAST(speed_max AS DOUBLE) END AS value FROM rides_info
  UNION ALL SELECT 'stop_times' AS column_name, CASE WHEN isnan(CAST(stop_times AS DOUBLE)) THEN NULL ELSE CAST(stop_times AS DOUBLE) END AS value FROM rides_info
  UNION ALL SELECT 'distance' AS column_name, CASE WHEN isnan(CAST(distance AS DOUBLE)) THEN NULL ELSE CAST(distance AS DOUBLE) END AS value FROM rides_info
  UNION ALL SELECT 'refueling' AS column_name, CASE WHEN isnan(CAST(refueling AS DOUBLE)) THEN NULL ELSE CAST(refueling AS DOUBLE) END AS value FROM rides_info
  UNION ALL SELECT 'user_ride_quality' AS column_name, CASE WHEN isnan(CAST(user_ride_quality AS DOUBLE)) THEN NULL ELSE CAST(user_ride_quality AS DOUBLE) END AS value FROM rides_info
  UNION ALL SELECT 'deviation_normal' AS column_name, CASE WHEN isnan(CAST(deviation_normal AS DOUBLE)) THEN NULL ELSE CAST(deviation_normal AS DOUBLE) END AS value FROM rides_info
)
SELECT column_name, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY column_name
