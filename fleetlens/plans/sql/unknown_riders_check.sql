-- Rider keys of rides that are missing or absent from the rider table.
SELECT user_id, CAST(count(*) AS BIGINT) AS ride_rows, CAST(count(DISTINCT car_id) AS BIGINT) AS cars
FROM rides_info
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM driver_info WHERE user_id IS NOT NULL)
GROUP BY user_id
