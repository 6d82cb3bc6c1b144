-- Class shares among the cars with the same text value: those before it for a training car, all of them for others.
WITH cars AS (
  SELECT 'train' AS car_set, car_id, model, car_type, fuel_type, target_class FROM car_train
  UNION ALL SELECT 'test', car_id, model, car_type, fuel_type, NULL FROM car_test
  UNION ALL SELECT 'model_test', car_id, model, car_type, fuel_type, NULL FROM model_test
),
long AS (
  SELECT car_set, car_id, target_class, md5(car_id) AS digest, 'model' AS column_name, model AS value FROM cars
  UNION ALL SELECT car_set, car_id, target_class, md5(car_id), 'car_type', car_type FROM cars
  UNION ALL SELECT car_set, car_id, target_class, md5(car_id), 'fuel_type', fuel_type FROM cars
),
classes AS (SELECT DISTINCT target_class AS class_label FROM car_train WHERE target_class IS NOT NULL),
counted AS (
  SELECT car_set, car_id, column_name, class_label,
         coalesce(CASE WHEN car_set = 'train' THEN count(target_class) OVER before ELSE count(target_class) OVER every END, 0) AS seen,
         coalesce(CASE WHEN car_set = 'train' THEN count(CASE WHEN target_class = class_label THEN 1 END) OVER before
                       ELSE count(CASE WHEN target_class = class_label THEN 1 END) OVER every END, 0) AS hits
  FROM long CROSS JOIN classes
  WINDOW every AS (PARTITION BY column_name, value, class_label),
         before AS (PARTITION BY column_name, value, class_label ORDER BY CASE WHEN car_set = 'train' THEN 0 ELSE 1 END, digest, car_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT car_set, car_id, column_name, class_label, seen,
       (hits + 1.0::DOUBLE / (SELECT count(*) FROM classes)) / (seen + 1) AS share
FROM counted
