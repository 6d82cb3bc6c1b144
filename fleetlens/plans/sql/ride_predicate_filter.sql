-- Rides whose distance exceeds what their top speed allows in their duration.
SELECT * FROM rides_info
WHERE distance > speed_max * ride_duration / 60.0
  AND NOT isnan(distance) AND NOT isnan(speed_max)
