-- Rows failing each outlier bound, and any of them, out of all rides.
WITH f AS (
  SELECT coalesce(ride_duration < 300, false) = false AS d,
         coalesce(ride_cost < 4000 AND NOT isnan(ride_cost), false) = false AS c,
         coalesce(distance < 7000 AND NOT isnan(distance), false) = false AS x
  FROM rides_info
),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE d) AS fd, count(*) FILTER (WHERE c) AS fc,
             count(*) FILTER (WHERE x) AS fx, count(*) FILTER (WHERE d OR c OR x) AS fa FROM f)
SELECT rule, CAST(n AS BIGINT) AS failing_rows, CAST(total AS BIGINT) AS total_rows, n * 1.0 / total AS share FROM (
  SELECT 'ride_duration' AS rule, fd AS n, total FROM t UNION ALL
  SELECT 'ride_cost', fc, total FROM t UNION ALL
  SELECT 'distance', fx, total FROM t UNION ALL
  SELECT 'any', fa, total FROM t)
