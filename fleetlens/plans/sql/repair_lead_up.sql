-- How each repaired car was driven in the seven days before the repair.
WITH starts AS (
  SELECT *, CASE WHEN regexp_full_match(ride_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime(ride_date, '%Y-%m-%d %H:%M:%S')
                 WHEN regexp_full_match(ride_date, '\d{4}-\d{2}-\d{2}')
                   THEN try_strptime(ride_date, '%Y-%m-%d')
                 WHEN regexp_full_match(ride_date, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}')
                   THEN try_strptime(ride_date, '%d.%m.%Y %H:%M') END AS start
  FROM rides_info WHERE ride_duration < 300 AND ride_cost < 4000 AND distance < 7000
), rides AS (
  SELECT * FROM starts WHERE start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY ingested_at) = 1
), repairs AS (
  SELECT DISTINCT car_id, try_strptime(fix_date, '%Y-%m-%d %H:%M') AS fix_ts, work_type
  FROM fix_info WHERE regexp_full_match(fix_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}')
)
SELECT f.car_id, fix_ts, work_type, count(ride_id) AS rides, sum(distance) AS distance_sum,
       avg(speed_max) FILTER (NOT isnan(speed_max)) AS speed_max_mean,
       avg(stop_times) AS stop_times_mean,
       avg(user_ride_quality) FILTER (NOT isnan(user_ride_quality)) AS user_ride_quality_mean,
       avg(deviation_normal) FILTER (NOT isnan(deviation_normal)) AS deviation_normal_mean,
       date_diff('microsecond', max(start), fix_ts) / 3.6e9 AS hours_since_last_ride
FROM repairs f LEFT JOIN rides r
  ON r.car_id = f.car_id AND r.start < fix_ts AND r.start >= fix_ts - INTERVAL 7 DAY
WHERE fix_ts IS NOT NULL
GROUP BY f.car_id, fix_ts, work_type
