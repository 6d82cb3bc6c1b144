-- Per car with a kept ride: kept rides with refuelling, and their share of rides with a refuelling value.
WITH kept AS (
  SELECT car_id, refueling FROM rides_info
  WHERE ride_duration < 300 AND ride_cost < 4000 AND distance < 7000
    AND NOT isnan(ride_cost) AND NOT isnan(distance)
)
SELECT car_id,
       CAST(count(CASE WHEN refueling = 1 THEN 1 END) AS BIGINT) AS refueling_rides,
       CASE WHEN count(refueling) = 0 THEN NULL
            ELSE count(CASE WHEN refueling = 1 THEN 1 END) * 1.0 / count(refueling) END AS refueling_share
FROM kept GROUP BY car_id
