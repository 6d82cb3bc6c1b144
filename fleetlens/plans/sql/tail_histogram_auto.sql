-- Histogram of target_reg above 15000 with width min(Sturges, Freedman-Diaconis).
WITH v AS (SELECT target_reg AS v FROM car_train WHERE target_reg > 15000 AND NOT isnan(target_reg)),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi,
             quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM v),
w0 AS (SELECT *, hi - lo AS r,
              CASE WHEN iqr > 0 THEN least((hi - lo) / (log2(n) + 1), 2 * iqr / pow(n, 1.0 / 3))
                   ELSE (hi - lo) / (log2(n) + 1) END AS w1 FROM s WHERE n > 0),
ed AS (SELECT CASE WHEN r = 0 THEN lo - 0.5 ELSE lo END AS lo,
              CASE WHEN r = 0 THEN 1.0 ELSE w1 END AS w,
              CASE WHEN r = 0 THEN 1 ELSE greatest(1, CAST(ceil(r / w1) AS BIGINT)) END AS n FROM w0),
g0 AS (SELECT v.v, e.lo, e.w, e.n, least(floor((v.v - e.lo) / e.w), e.n - 1) AS i0 FROM v, ed e),
g1 AS (SELECT *, CASE WHEN v < lo + i0 * w THEN i0 - 1 ELSE i0 END AS i1 FROM g0),
g2 AS (SELECT CAST(greatest(CASE WHEN i1 < n - 1 AND v >= lo + (i1 + 1) * w THEN i1 + 1 ELSE i1 END, 0) AS INTEGER) AS bin FROM g1),
counts AS (SELECT bin, count(*) AS c FROM g2 GROUP BY 1),
grid AS (SELECT CAST(b.range AS INTEGER) AS bin, e.lo + b.range * e.w AS bin_lo, e.lo + (b.range + 1) * e.w AS bin_hi
         FROM ed e, range(0, 100000) b WHERE b.range < e.n)
SELECT grid.bin, bin_lo, bin_hi, CAST(coalesce(c, 0) AS BIGINT) AS count FROM grid LEFT JOIN counts USING (bin)
