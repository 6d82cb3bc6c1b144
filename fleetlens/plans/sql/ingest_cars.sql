-- Registry of the three car tables with a cleaned type and a validity flag.
WITH cars AS (
  SELECT 'train' AS car_set, car_id, model, car_type, fuel_type, car_rating, year_to_start, riders,
         year_to_work, target_reg, target_class FROM car_train
  UNION ALL
  SELECT 'test', car_id, model, car_type, fuel_type, car_rating, year_to_start, riders,
         year_to_work, CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR) FROM car_test
  UNION ALL
  SELECT 'model_test', car_id, model, car_type, fuel_type, car_rating, year_to_start, riders,
         year_to_work, target_reg, target_class FROM model_test
),
sets AS (SELECT car_id, count(DISTINCT car_set) AS n FROM cars GROUP BY car_id),
c AS (
  SELECT cars.*, sets.n,
         CASE WHEN lower(trim(car_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))
                   IN ('economy', 'standart', 'business', 'premium')
              THEN lower(trim(car_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) END AS car_type_clean
  FROM cars JOIN sets USING (car_id)
)
SELECT car_set, car_id, model, car_type, car_type_clean, fuel_type, car_rating, year_to_start, riders,
       year_to_work, CASE WHEN isnan(target_reg) THEN NULL ELSE target_reg END AS target_reg, target_class,
       coalesce(car_type_clean IS NOT NULL AND n = 1
                AND (car_set = 'test' OR target_class IS NOT NULL), false) AS valid
FROM c
