-- Pairs of well-formed boxes that share a point, with the area of their intersection.
WITH ok AS (
    SELECT * FROM bounding_boxes
    WHERE x_min IS NOT NULL AND y_min IS NOT NULL AND x_max IS NOT NULL AND y_max IS NOT NULL
      AND x_min <= x_max AND y_min <= y_max
)
SELECT a.id AS box_a, b.id AS box_b,
       (least(a.x_max, b.x_max) - greatest(a.x_min, b.x_min))
     * (least(a.y_max, b.y_max) - greatest(a.y_min, b.y_min)) AS overlap_area
FROM ok a JOIN ok b
  ON a.id < b.id AND a.x_min <= b.x_max AND b.x_min <= a.x_max AND a.y_min <= b.y_max AND b.y_min <= a.y_max
