-- Trips per (origin box, destination box) combination.
SELECT o.id AS origin_box_id, d.id AS destination_box_id, count(*) AS trip_count
FROM trips t
JOIN bounding_boxes o
  ON o.x_min <= t.origin_x AND t.origin_x <= o.x_max AND o.y_min <= t.origin_y AND t.origin_y <= o.y_max
JOIN bounding_boxes d
  ON d.x_min <= t.destination_x AND t.destination_x <= d.x_max
 AND d.y_min <= t.destination_y AND t.destination_y <= d.y_max
GROUP BY o.id, d.id
