-- Ride times read from the three accepted layouts; anything else is NULL.
WITH p AS (
  SELECT ride_id, ingested_at, ride_date,
         CASE WHEN regexp_full_match(ride_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ride_date, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(ride_date, '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(ride_date, '%Y-%m-%d')
              WHEN regexp_full_match(ride_date, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}')
                THEN try_strptime(ride_date, '%d.%m.%Y %H:%M') END AS ride_ts
  FROM rides_info
)
SELECT ride_id, ingested_at, ride_date, ride_ts, ride_ts IS NOT NULL AS parsed FROM p
