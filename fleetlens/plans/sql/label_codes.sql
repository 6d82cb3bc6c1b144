-- Class codes in code-point order of the distinct classes; -1 for a missing class.
WITH c AS (SELECT target_class, CAST(row_number() OVER (ORDER BY target_class) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT target_class FROM car_train WHERE target_class IS NOT NULL))
SELECT t.car_id, t.target_class, coalesce(c.code, -1) AS label_code
FROM car_train t LEFT JOIN c ON c.target_class = t.target_class
