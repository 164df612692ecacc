-- Trips per (region, datasource) and their share of the region.
SELECT region, datasource, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM trips
GROUP BY region, datasource
