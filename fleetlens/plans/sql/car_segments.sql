-- Training cars of the elite and common segments, by exact car type.
SELECT *, CASE WHEN car_type IN ('business', 'premium') THEN 'elite' ELSE 'common' END AS segment
FROM car_train WHERE car_type IN ('business', 'premium', 'economy', 'standart')
