-- Per car over all rides: row count, ride_cost extremes and spread, top speed, distinct riders.
WITH r AS (
  SELECT car_id, user_id,
         CASE WHEN isnan(ride_cost) THEN NULL ELSE ride_cost END AS ride_cost,
         CASE WHEN isnan(speed_max) THEN NULL ELSE speed_max END AS speed_max
  FROM rides_info
)
SELECT car_id, CAST(count(*) AS BIGINT) AS ride_rows,
       min(ride_cost) AS ride_cost_min, max(ride_cost) AS ride_cost_max,
       stddev_samp(ride_cost) AS ride_cost_std, var_samp(ride_cost) AS ride_cost_var,
       max(speed_max) AS speed_max_max,
       CAST(count(DISTINCT user_id) AS BIGINT) AS user_id_nunique
FROM r GROUP BY car_id
