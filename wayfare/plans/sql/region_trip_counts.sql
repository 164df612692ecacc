-- Trips per region.
SELECT region, count(*) AS occurrences FROM trips GROUP BY region
