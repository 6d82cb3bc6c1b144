-- Training cars with target_reg strictly above 15000.
SELECT * FROM car_train WHERE target_reg > 15000 AND NOT isnan(target_reg)
