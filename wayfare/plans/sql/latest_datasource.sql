-- For the two busiest regions, the datasource of each trip at the region's latest time.
WITH counts AS (
    SELECT region, count(*) AS occurrences FROM trips GROUP BY region
),
top AS (
    SELECT * FROM counts ORDER BY occurrences DESC, region ASC NULLS FIRST LIMIT 2
)
SELECT t.region, t.datasource, top.occurrences
FROM trips t
JOIN top ON t.region = top.region
WHERE t.datetime = (SELECT max(datetime) FROM trips x WHERE x.region = t.region)
