-- Valid ride deliveries (readable time, present non-negative duration, cost, distance), one per ride: the earliest loaded.
WITH p AS (
  SELECT *,
         CASE WHEN regexp_full_match(ride_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ride_date, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(ride_date, '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(ride_date, '%Y-%m-%d')
              WHEN regexp_full_match(ride_date, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}')
                THEN try_strptime(ride_date, '%d.%m.%Y %H:%M') END AS ride_ts
  FROM rides_info
),
v AS (
  SELECT * FROM p
  WHERE ride_ts IS NOT NULL AND ride_duration >= 0
    AND ride_cost >= 0 AND NOT isnan(ride_cost) AND distance >= 0 AND NOT isnan(distance)
),
d AS (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ingested_at) AS rn FROM v)
SELECT user_id, car_id, ride_id, ride_date,
       CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
       ride_duration, ride_cost,
       CASE WHEN isnan(speed_avg) THEN NULL ELSE speed_avg END AS speed_avg,
       CASE WHEN isnan(speed_max) THEN NULL ELSE speed_max END AS speed_max,
       stop_times, distance, refueling,
       CASE WHEN isnan(user_ride_quality) THEN NULL ELSE user_ride_quality END AS user_ride_quality,
       CASE WHEN isnan(deviation_normal) THEN NULL ELSE deviation_normal END AS deviation_normal,
       ingested_at, ride_ts
FROM d WHERE rn = 1
