-- 31 equal-width bins of car_rating from its min to its max.
SELECT bin, bin_lo, bin_hi, count FROM (
WITH vals AS (SELECT 'x' AS series, car_rating AS v FROM car_train),
present AS (SELECT series, v FROM vals WHERE v IS NOT NULL AND NOT isnan(v)),
st AS (
  SELECT series, 31 AS n,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM present GROUP BY series
),
ed AS (SELECT series, n, lo, (hi - lo) / n AS w FROM st),
g0 AS (SELECT p.series, p.v, e.lo, e.w, e.n, least(floor((p.v - e.lo) / e.w), e.n - 1) AS i0 FROM present p JOIN ed e USING (series)),
g1 AS (SELECT *, CASE WHEN v < lo + i0 * w THEN i0 - 1 ELSE i0 END AS i1 FROM g0),
g2 AS (SELECT series, CAST(greatest(CASE WHEN i1 < n - 1 AND v >= lo + (i1 + 1) * w THEN i1 + 1 ELSE i1 END, 0) AS INTEGER) AS bin FROM g1),
counts AS (SELECT series, bin, count(*) AS c FROM g2 GROUP BY 1, 2),
grid AS (SELECT e.series, CAST(b.range AS INTEGER) AS bin, e.lo + b.range * e.w AS bin_lo, e.lo + (b.range + 1) * e.w AS bin_hi
         FROM ed e, range(0, 1000) b WHERE b.range < e.n)
SELECT grid.series, grid.bin, bin_lo, bin_hi, CAST(coalesce(c, 0) AS BIGINT) AS count
FROM grid LEFT JOIN counts USING (series, bin)
)
