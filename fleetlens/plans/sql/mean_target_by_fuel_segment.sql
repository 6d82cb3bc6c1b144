-- Mean target_reg per fuel type within the elite and common segments.
SELECT segment, fuel_type, CAST(count(v) AS BIGINT) AS cars, avg(v) AS mean_target_reg
FROM (SELECT CASE WHEN car_type IN ('business', 'premium') THEN 'elite' ELSE 'common' END AS segment,
             fuel_type, CASE WHEN isnan(target_reg) THEN NULL ELSE target_reg END AS v
      FROM car_train WHERE car_type IN ('business', 'premium', 'economy', 'standart'))
WHERE fuel_type IS NOT NULL GROUP BY segment, fuel_type
