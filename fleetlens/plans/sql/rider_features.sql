WITH pairs AS (
    SELECT DISTINCT car_id, user_id FROM rides_info
    WHERE ride_duration < 300 AND ride_cost < 4000 AND distance < 7000
), riders AS (
    SELECT user_id, CASE WHEN age BETWEEN 18 AND 100 THEN age END AS age,
           CASE WHEN NOT isnan(user_rating) THEN user_rating END AS user_rating, user_time_accident
    FROM driver_info
)
SELECT car_id, count(r.user_id) AS user_id_nunique,
       avg(age) AS age_mean, median(age) AS age_median,
       avg(user_rating) AS user_rating_mean, median(user_rating) AS user_rating_median,
       CAST(coalesce(sum(user_time_accident), 0) AS BIGINT) AS user_time_accident_sum,
       avg(user_time_accident) AS user_time_accident_mean
FROM pairs LEFT JOIN riders r USING (user_id) GROUP BY car_id
