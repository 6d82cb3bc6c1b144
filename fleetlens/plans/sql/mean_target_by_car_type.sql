-- Mean target_reg per car type as given, over present values.
SELECT car_type, CAST(count(v) AS BIGINT) AS cars, avg(v) AS mean_target_reg
FROM (SELECT car_type, CASE WHEN isnan(target_reg) THEN NULL ELSE target_reg END AS v FROM car_train)
WHERE car_type IS NOT NULL GROUP BY car_type
