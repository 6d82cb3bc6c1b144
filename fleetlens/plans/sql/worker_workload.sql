SELECT worker_id, work_type, count(*) AS repair_rows,
       CAST(coalesce(sum(work_duration), 0) AS BIGINT) AS work_duration_sum,
       median(work_duration) AS work_duration_median,
       count(DISTINCT car_id) AS car_id_nunique
FROM fix_info GROUP BY worker_id, work_type
