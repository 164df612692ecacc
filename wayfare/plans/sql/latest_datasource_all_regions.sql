-- For every region, the datasource of each trip at its latest time, with the region's count.
WITH counts AS (
    SELECT region, count(*) AS occurrences FROM trips GROUP BY region
)
SELECT t.region, t.datasource, c.occurrences
FROM trips t
JOIN counts c ON t.region = c.region
WHERE t.datetime = (SELECT max(datetime) FROM trips x WHERE x.region = t.region)
