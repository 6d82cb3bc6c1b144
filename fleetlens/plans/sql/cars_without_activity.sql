-- Cars of the three car tables lacking any repair or any kept ride.
WITH cars AS (
  SELECT 'train' AS car_set, car_id FROM car_train
  UNION ALL SELECT 'test', car_id FROM car_test
  UNION ALL SELECT 'model_test', car_id FROM model_test
),
flags AS (
  SELECT car_set, car_id,
         car_id IN (SELECT car_id FROM fix_info WHERE car_id IS NOT NULL) AS has_repairs,
         car_id IN (SELECT car_id FROM rides_info
                    WHERE ride_duration < 300 AND ride_cost < 4000 AND distance < 7000
                      AND NOT isnan(ride_cost) AND NOT isnan(distance)) AS has_kept_rides
  FROM cars
)
SELECT * FROM flags WHERE NOT has_repairs OR NOT has_kept_rides
