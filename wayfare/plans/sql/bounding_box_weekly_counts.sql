-- Trips per box and ISO week by origin; a NULL-week group counts its trips.
WITH pairs AS (
    SELECT t.id, b.id AS bounding_box_id
    FROM trips t JOIN bounding_boxes b
      ON b.x_min <= t.origin_x AND t.origin_x <= b.x_max
     AND b.y_min <= t.origin_y AND t.origin_y <= b.y_max
)
SELECT p.bounding_box_id, CAST(weekofyear(t.datetime) AS INTEGER) AS trip_week, count(*) AS trip_count
FROM pairs p JOIN trips t ON p.id = t.id
GROUP BY p.bounding_box_id, trip_week
