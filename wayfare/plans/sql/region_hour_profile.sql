-- Trips per region and hour of day, with their share of the region.
SELECT region, CAST(hour(datetime) AS INTEGER) AS hour, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM trips
GROUP BY region, hour
