-- Every (trip, box) with the trip's origin in the box, edges included.
WITH pairs AS (
    SELECT t.id, b.id AS bounding_box_id
    FROM trips t JOIN bounding_boxes b
      ON b.x_min <= t.origin_x AND t.origin_x <= b.x_max
     AND b.y_min <= t.origin_y AND t.origin_y <= b.y_max
)
SELECT id, bounding_box_id FROM pairs
