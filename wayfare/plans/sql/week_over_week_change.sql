-- Trips per region and ISO year-week, with the previous calendar week's count and the change.
WITH weekly AS (
    SELECT region, CAST(date_trunc('week', datetime) AS DATE) AS week_start, count(*) AS trip_count
    FROM trips
    WHERE datetime IS NOT NULL
    GROUP BY region, week_start
),
firsts AS (
    SELECT region, min(week_start) AS first_week FROM weekly GROUP BY region
)
SELECT w.region,
       CAST(isoyear(w.week_start) AS INTEGER) AS iso_year,
       CAST(weekofyear(w.week_start) AS INTEGER) AS iso_week,
       w.trip_count,
       CASE WHEN w.week_start = f.first_week THEN NULL ELSE coalesce(p.trip_count, 0) END AS previous_count,
       w.trip_count - CASE WHEN w.week_start = f.first_week THEN NULL ELSE coalesce(p.trip_count, 0) END AS change
FROM weekly w
JOIN firsts f ON w.region IS NOT DISTINCT FROM f.region
LEFT JOIN weekly p ON p.region IS NOT DISTINCT FROM w.region AND p.week_start = w.week_start - INTERVAL 7 DAY
