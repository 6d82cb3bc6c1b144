-- Per feature: car_test against car_train; PSI over training-decile bins, missing values in their own bin.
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
cars AS (
  SELECT 'train' AS car_set, car_id FROM car_train UNION ALL SELECT 'test', car_id FROM car_test
),
feats AS (
  SELECT c.car_set, f.* EXCLUDE (car_id), r.* EXCLUDE (car_id)
  FROM cars c LEFT JOIN fixes f ON f.car_id = c.car_id LEFT JOIN rides r ON r.car_id = c.car_id
),
long AS (SELECT * FROM feats UNPIVOT INCLUDE NULLS (value FOR feature IN (destroy_degree_mean, destroy_degree_median, destroy_degree_count, work_duration_sum, work_duration_mean, rating_mean, rating_median, ride_duration_mean, ride_duration_median, ride_duration_sum, ride_cost_mean, ride_cost_median, speed_avg_mean, speed_avg_median, speed_max_mean, speed_max_median, stop_times_mean, stop_times_median, stop_times_sum, distance_mean, distance_median, distance_sum, refueling_sum))),
edges AS (
  SELECT feature, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e
  FROM long WHERE car_set = 'train' AND value IS NOT NULL GROUP BY feature
),
binned AS (
  SELECT l.feature, l.car_set,
         CASE WHEN l.value IS NULL THEN -1 ELSE len(list_filter(e.e, lambda x: round(x, 9) < round(l.value, 9))) END AS bin
  FROM long l JOIN edges e ON e.feature = l.feature
),
counts AS (SELECT feature, car_set, bin, count(*) AS n FROM binned GROUP BY feature, car_set, bin),
totals AS (SELECT feature, car_set, sum(n) AS total FROM counts GROUP BY feature, car_set),
shares AS (
  SELECT c.feature, c.car_set, c.bin, greatest(c.n / t.total, 1e-4) AS share
  FROM counts c JOIN totals t ON t.feature = c.feature AND t.car_set = c.car_set
),
wide AS (
  SELECT feature, bin,
         coalesce(max(share) FILTER (WHERE car_set = 'train'), 1e-4) AS p,
         coalesce(max(share) FILTER (WHERE car_set = 'test'), 1e-4) AS q
  FROM shares GROUP BY feature, bin
),
psi AS (SELECT feature, sum((q - p) * ln(q / p)) AS psi FROM wide GROUP BY feature),
moments AS (
  SELECT feature,
         avg(value) FILTER (WHERE car_set = 'train') AS train_mean,
         avg(value) FILTER (WHERE car_set = 'test') AS test_mean,
         (count(*) FILTER (WHERE car_set = 'train' AND value IS NULL)) * 1.0
           / (count(*) FILTER (WHERE car_set = 'train')) AS train_missing_share,
         (count(*) FILTER (WHERE car_set = 'test' AND value IS NULL)) * 1.0
           / (count(*) FILTER (WHERE car_set = 'test')) AS test_missing_share
  FROM long GROUP BY feature
)
SELECT m.feature, m.train_mean, m.test_mean, m.train_missing_share, m.test_missing_share, psi.psi
FROM moments m JOIN psi ON psi.feature = m.feature
