-- Weekly average per (region, datasource).
WITH weekly AS (
    SELECT region, datasource, weekofyear(datetime) AS trip_week, count(datetime) AS trip_count
    FROM trips
    GROUP BY region, datasource, trip_week
)
SELECT region, datasource, CAST(avg(trip_count) AS DOUBLE) AS weekly_average
FROM weekly
GROUP BY region, datasource
