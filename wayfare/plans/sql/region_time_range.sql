-- First and last trip time, trip count and NULL-time count per region.
SELECT region, min(datetime) AS first_trip, max(datetime) AS last_trip, count(*) AS trip_count,
       count(*) FILTER (WHERE datetime IS NULL) AS null_datetime_count
FROM trips
GROUP BY region
