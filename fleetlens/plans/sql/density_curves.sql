-- Gaussian kernel density (Scott bandwidth) on 200 points per series, scaled to histogram counts.
WITH vals AS (
  SELECT 'car_rating' AS series, car_rating AS v FROM car_train
  UNION ALL SELECT 'target_reg', target_reg FROM car_train
  UNION ALL SELECT 'target_reg_elite', target_reg FROM car_train WHERE car_type IN ('business', 'premium')
  UNION ALL SELECT 'target_reg_common', target_reg FROM car_train WHERE car_type IN ('economy', 'standart')
),
p AS (SELECT series, v FROM vals WHERE v IS NOT NULL AND NOT isnan(v)),
st AS (SELECT series, count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi,
              CASE series WHEN 'target_reg_elite' THEN 17 ELSE 31 END AS bins
       FROM p GROUP BY series HAVING count(*) >= 2 AND stddev_samp(v) > 0),
grid AS (SELECT st.*, CAST(g.range AS INTEGER) AS point, st.lo + g.range * (st.hi - st.lo) / 199 AS x,
                st.s * pow(st.n, -0.2) AS h FROM st, range(0, 200) g),
k AS (SELECT grid.series, grid.point, grid.x, grid.n, grid.h, grid.lo, grid.hi, grid.bins,
             sum(exp(-pow((grid.x - p.v) / grid.h, 2) / 2)) AS ks
      FROM grid JOIN p ON p.series = grid.series
      GROUP BY grid.series, grid.point, grid.x, grid.n, grid.h, grid.lo, grid.hi, grid.bins)
SELECT series, point, x, ks / (n * h * sqrt(2 * pi())) AS density,
       ks / (n * h * sqrt(2 * pi())) * n * (hi - lo) / bins AS count_scale
FROM k
