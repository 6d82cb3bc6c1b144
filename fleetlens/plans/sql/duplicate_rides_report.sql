-- Rides delivered more than once: copies, distinct rows, first and last load time.
WITH d AS (
  SELECT ride_id, ingested_at, count(*) AS copies FROM rides_info
  GROUP BY user_id, car_id, ride_id, ride_date, rating, ride_duration, ride_cost, speed_avg, speed_max,
           stop_times, distance, refueling, user_ride_quality, deviation_normal, ingested_at
)
SELECT ride_id, CAST(sum(copies) AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS distinct_rows,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM d GROUP BY ride_id HAVING sum(copies) > 1
