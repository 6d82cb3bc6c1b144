-- Exact summary of the numeric car columns: count, mean, sample deviation, min, interpolated quartiles, max.
WITH long AS (
  SELECT 'car_rating' AS column_name, CASE WHEN isnan(CAST(car_rating AS DOUBLE)) THEN NULL ELSE CAST(car_rating AS DOUBLE) END AS value FROM car_train
  UNION ALL SELECT 'year_to_start' AS column_name, CASE WHEN isnan(CAST(year_to_start AS DOUBLE)) THEN NULL ELSE CAST(year_to_start AS DOUBLE) END AS value FROM car_train
  UNION ALL SELECT 'riders' AS column_name, CASE WHEN isnan(CAST(riders AS DOUBLE)) THEN NULL ELSE CAST(riders AS DOUBLE) END AS value FROM car_train
  UNION ALL SELECT 'year_to_work' AS column_name, CASE WHEN isnan(CAST(year_to_work AS DOUBLE)) THEN NULL ELSE CAST(year_to_work AS DOUBLE) END AS value FROM car_train
  UNION ALL SELECT 'target_reg' AS column_name, CASE WHEN isnan(CAST(target_reg AS DOUBLE)) THEN NULL ELSE CAST(target_reg AS DOUBLE) END AS value FROM car_train
)
SELECT column_name, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY column_name
