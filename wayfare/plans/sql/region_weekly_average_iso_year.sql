-- Weekly average per region where weeks are (ISO year, ISO week) pairs.
WITH weekly AS (
    SELECT region, isoyear(datetime) AS trip_year, weekofyear(datetime) AS trip_week,
           count(datetime) AS trip_count
    FROM trips
    GROUP BY region, trip_year, trip_week
)
SELECT region, CAST(avg(trip_count) AS DOUBLE) AS weekly_average
FROM weekly
GROUP BY region
