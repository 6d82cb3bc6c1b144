-- Cars named by rides or repairs but by none of the car tables, with row counts.
WITH known AS (SELECT car_id FROM car_train UNION SELECT car_id FROM car_test UNION SELECT car_id FROM model_test),
r AS (SELECT car_id, count(*) AS n FROM rides_info GROUP BY car_id),
f AS (SELECT car_id, count(*) AS n FROM fix_info GROUP BY car_id),
u AS (SELECT coalesce(r.car_id, f.car_id) AS car_id, r.n AS ride_rows, f.n AS repair_rows
      FROM r FULL OUTER JOIN f ON r.car_id = f.car_id)
SELECT car_id, CAST(coalesce(ride_rows, 0) AS BIGINT) AS ride_rows, CAST(coalesce(repair_rows, 0) AS BIGINT) AS repair_rows
FROM u WHERE car_id NOT IN (SELECT car_id FROM known)
