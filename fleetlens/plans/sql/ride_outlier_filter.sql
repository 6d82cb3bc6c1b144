-- Plausible rides: duration < 300, cost < 4000, distance < 7000, all present and not NaN.
SELECT * FROM rides_info
WHERE ride_duration < 300 AND ride_cost < 4000 AND distance < 7000
  AND NOT isnan(ride_cost) AND NOT isnan(distance)
