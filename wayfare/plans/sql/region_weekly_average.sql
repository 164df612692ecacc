-- Weekly average per region: trips with a known week over distinct week values (NULL is one).
WITH weekly AS (
    SELECT region, CAST(weekofyear(datetime) AS INTEGER) AS trip_week, count(datetime) AS trip_count
    FROM trips
    GROUP BY region, trip_week
)
SELECT 'region_weekly_average' AS report, region, CAST(avg(trip_count) AS DOUBLE) AS weekly_average
FROM weekly
GROUP BY region
