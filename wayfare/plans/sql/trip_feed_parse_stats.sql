-- Per region text: lines, clean lines and failures of each check.
WITH parts AS (
    SELECT *,
           CASE WHEN instr(origin_coord, 'POINT (') > 0
                THEN substr(origin_coord, instr(origin_coord, 'POINT (') + 7) END AS o_body,
           CASE WHEN instr(destination_coord, 'POINT (') > 0
                THEN substr(destination_coord, instr(destination_coord, 'POINT (') + 7) END AS d_body
    FROM trip_feed
),
texts AS (
    SELECT *,
           regexp_extract(o_body, '(?s)^(.*) ([^ ]*)\)[^)]*$', 1) AS ox_t,
           regexp_extract(o_body, '(?s)^(.*) ([^ ]*)\)[^)]*$', 2) AS oy_t,
           regexp_extract(d_body, '(?s)^(.*) ([^ ]*)\)[^)]*$', 1) AS dx_t,
           regexp_extract(d_body, '(?s)^(.*) ([^ ]*)\)[^)]*$', 2) AS dy_t
    FROM parts
),
checks AS (
    SELECT region, origin_coord, destination_coord, datetime, datasource,
           coalesce(length(trim(region)) > 0, false) AS ok_region,
           coalesce(regexp_full_match(ox_t, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(trim(ox_t) AS DOUBLE))
                AND regexp_full_match(oy_t, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(trim(oy_t) AS DOUBLE)), false) AS ok_origin,
           coalesce(regexp_full_match(dx_t, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(trim(dx_t) AS DOUBLE))
                AND regexp_full_match(dy_t, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(trim(dy_t) AS DOUBLE)), false) AS ok_destination,
           coalesce(regexp_full_match(trim(datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                AND TRY_CAST(replace(trim(datetime), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false) AS ok_datetime
    FROM texts
)
SELECT region, count(*) AS lines,
       count(*) FILTER (WHERE ok_region AND ok_origin AND ok_destination AND ok_datetime) AS valid,
       count(*) FILTER (WHERE NOT ok_origin) AS bad_origin,
       count(*) FILTER (WHERE NOT ok_destination) AS bad_destination,
       count(*) FILTER (WHERE NOT ok_datetime) AS bad_datetime
FROM checks
GROUP BY region
