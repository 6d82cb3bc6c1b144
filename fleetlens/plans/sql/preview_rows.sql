-- First and last five training cars by car_id.
SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY car_id) AS INTEGER) AS rank, * FROM car_train
QUALIFY rank <= 5
UNION ALL
SELECT 'tail', CAST(row_number() OVER (ORDER BY car_id DESC) AS INTEGER) AS rank, * FROM car_train
QUALIFY rank <= 5
