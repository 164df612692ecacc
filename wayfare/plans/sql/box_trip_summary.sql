-- Every box with its trip origins and the distinct regions among them.
WITH pairs AS (
    SELECT t.id, b.id AS bounding_box_id
    FROM trips t JOIN bounding_boxes b
      ON b.x_min <= t.origin_x AND t.origin_x <= b.x_max
     AND b.y_min <= t.origin_y AND t.origin_y <= b.y_max
)
SELECT b.id AS bounding_box_id, count(t.id) AS trip_count, count(DISTINCT t.region) AS region_count
FROM bounding_boxes b LEFT JOIN pairs p ON p.bounding_box_id = b.id LEFT JOIN trips t ON t.id = p.id
GROUP BY b.id
