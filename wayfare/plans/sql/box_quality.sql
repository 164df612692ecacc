-- The first problem of each box that cannot hold a trip.
SELECT id AS bounding_box_id,
       CASE WHEN x_min IS NULL OR y_min IS NULL OR x_max IS NULL OR y_max IS NULL THEN 'null_bound'
            WHEN x_min > x_max OR y_min > y_max THEN 'inverted'
            WHEN x_min = x_max OR y_min = y_max THEN 'zero_area' END AS problem
FROM bounding_boxes
WHERE x_min IS NULL OR y_min IS NULL OR x_max IS NULL OR y_max IS NULL
   OR x_min > x_max OR y_min > y_max OR x_min = x_max OR y_min = y_max
