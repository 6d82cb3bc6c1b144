-- Box-plot statistics of target_reg: quartiles, whiskers inside 1.5 IQR, outlier count.
WITH v AS (SELECT target_reg AS v FROM car_train WHERE target_reg IS NOT NULL AND NOT isnan(target_reg)),
q AS (SELECT count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT CAST(n AS BIGINT) AS n, q1, median, q3,
       (SELECT min(v) FROM v WHERE v >= f.lo) AS lower_whisker,
       (SELECT max(v) FROM v WHERE v <= f.hi) AS upper_whisker,
       (SELECT CAST(count(*) AS BIGINT) FROM v WHERE v < f.lo OR v > f.hi) AS outliers
FROM f
