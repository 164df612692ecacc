-- Trips per region and calendar day.
SELECT region, CAST(datetime AS DATE) AS trip_date, count(*) AS trip_count
FROM trips
GROUP BY region, trip_date
