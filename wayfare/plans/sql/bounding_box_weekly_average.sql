-- Weekly average per box of the trips starting in it.
WITH pairs AS (
    SELECT t.id, b.id AS bounding_box_id
    FROM trips t JOIN bounding_boxes b
      ON b.x_min <= t.origin_x AND t.origin_x <= b.x_max
     AND b.y_min <= t.origin_y AND t.origin_y <= b.y_max
),
weekly AS (
    SELECT p.bounding_box_id, weekofyear(t.datetime) AS trip_week, count(t.datetime) AS trip_count
    FROM pairs p JOIN trips t ON p.id = t.id
    GROUP BY p.bounding_box_id, trip_week
)
SELECT 'bounding_box_weekly_average' AS report, bounding_box_id, CAST(avg(trip_count) AS DOUBLE) AS weekly_average
FROM weekly
GROUP BY bounding_box_id
