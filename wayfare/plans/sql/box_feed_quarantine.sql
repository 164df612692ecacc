-- Box lines with an invalid bound, or inverted when all four are valid.
WITH checks AS (
    SELECT *,
           coalesce(regexp_full_match(x_min, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') AND isfinite(TRY_CAST(trim(x_min) AS DOUBLE)), false) AS ok_x_min,
           coalesce(regexp_full_match(y_min, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') AND isfinite(TRY_CAST(trim(y_min) AS DOUBLE)), false) AS ok_y_min,
           coalesce(regexp_full_match(x_max, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') AND isfinite(TRY_CAST(trim(x_max) AS DOUBLE)), false) AS ok_x_max,
           coalesce(regexp_full_match(y_max, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') AND isfinite(TRY_CAST(trim(y_max) AS DOUBLE)), false) AS ok_y_max
    FROM box_feed
),
flagged AS (
    SELECT *,
           ok_x_min AND ok_y_min AND ok_x_max AND ok_y_max
           AND (TRY_CAST(trim(x_min) AS DOUBLE) > TRY_CAST(trim(x_max) AS DOUBLE)
                OR TRY_CAST(trim(y_min) AS DOUBLE) > TRY_CAST(trim(y_max) AS DOUBLE)) AS inverted
    FROM checks
)
SELECT region, cluster, x_min, y_min, x_max, y_max,
       concat_ws(',', CASE WHEN NOT ok_x_min THEN 'x_min' END, CASE WHEN NOT ok_y_min THEN 'y_min' END,
                      CASE WHEN NOT ok_x_max THEN 'x_max' END, CASE WHEN NOT ok_y_max THEN 'y_max' END,
                      CASE WHEN inverted THEN 'inverted' END) AS reasons
FROM flagged
WHERE NOT (ok_x_min AND ok_y_min AND ok_x_max AND ok_y_max) OR inverted
