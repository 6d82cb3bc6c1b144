-- Mean target_reg per car type among cars with target_reg above 15000.
SELECT car_type, CAST(count(*) AS BIGINT) AS cars, avg(target_reg) AS mean_target_reg
FROM car_train WHERE target_reg > 15000 AND NOT isnan(target_reg) AND car_type IS NOT NULL
GROUP BY car_type
