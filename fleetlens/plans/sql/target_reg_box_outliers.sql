-- Training cars whose target_reg lies beyond the box-plot fences.
WITH v AS (SELECT target_reg AS v FROM car_train WHERE target_reg IS NOT NULL AND NOT isnan(target_reg)),
f AS (SELECT quantile_cont(v, 0.25) - 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS lo,
             quantile_cont(v, 0.75) + 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS hi FROM v)
SELECT car_id, car_type, target_reg FROM car_train, f
WHERE NOT isnan(target_reg) AND (target_reg < f.lo OR target_reg > f.hi)
