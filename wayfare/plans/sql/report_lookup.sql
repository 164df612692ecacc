-- Report rows matching each lookup request's filters.
WITH centers AS (
    SELECT DISTINCT region, cluster, center FROM route_centroids
),
scored AS (
    SELECT t.id, c.cluster,
           (t.origin_x - c.center[1]) * (t.origin_x - c.center[1])
         + (t.origin_y - c.center[2]) * (t.origin_y - c.center[2])
         + (t.destination_x - c.center[3]) * (t.destination_x - c.center[3])
         + (t.destination_y - c.center[4]) * (t.destination_y - c.center[4]) AS d2
    FROM trips t JOIN centers c ON t.region = c.region
    WHERE t.origin_x IS NOT NULL AND t.origin_y IS NOT NULL
      AND t.destination_x IS NOT NULL AND t.destination_y IS NOT NULL
),
best AS (
    SELECT id, arg_min(cluster, (d2, cluster)) AS cluster FROM scored GROUP BY id
),
routed AS (
    SELECT t.*, CAST(weekofyear(t.datetime) AS INTEGER) AS trip_week,
           CASE WHEN b.cluster IS NOT NULL THEN 'route-' || CAST(b.cluster + 1 AS VARCHAR) END AS route
    FROM trips t LEFT JOIN best b ON t.id = b.id
),
pairs AS (
    SELECT t.id, b.id AS bounding_box_id
    FROM trips t JOIN bounding_boxes b
      ON b.x_min <= t.origin_x AND t.origin_x <= b.x_max
     AND b.y_min <= t.origin_y AND t.origin_y <= b.y_max
),
route_weeks AS (
    SELECT region, route, trip_week, count(trip_week) AS trip_count FROM routed GROUP BY region, route, trip_week
),
region_weeks AS (
    SELECT region, trip_week, count(trip_week) AS trip_count FROM routed GROUP BY region, trip_week
),
box_weeks AS (
    SELECT p.bounding_box_id, r.trip_week, count(r.trip_week) AS trip_count
    FROM pairs p JOIN routed r ON p.id = r.id
    GROUP BY p.bounding_box_id, r.trip_week
),
rows AS (
    SELECT 'region_weekly_average' AS report, region, CAST(NULL AS VARCHAR) AS route,
           CAST(NULL AS BIGINT) AS bounding_box_id, CAST(avg(trip_count) AS DOUBLE) AS weekly_average
    FROM region_weeks GROUP BY region
    UNION ALL
    SELECT 'region_route_weekly_average', region, route, NULL, CAST(avg(trip_count) AS DOUBLE)
    FROM route_weeks GROUP BY region, route
    UNION ALL
    SELECT 'bounding_box_weekly_average', NULL, NULL, bounding_box_id, CAST(avg(trip_count) AS DOUBLE)
    FROM box_weeks GROUP BY bounding_box_id
),
report AS (
    SELECT row_number() OVER (ORDER BY report ASC NULLS FIRST, region ASC NULLS FIRST,
                                       route ASC NULLS FIRST, bounding_box_id ASC NULLS FIRST) AS id,
           report, region, route, bounding_box_id, weekly_average
    FROM rows
),
lookups AS (
    SELECT request_id,
           CASE WHEN report IS NULL OR report = '' OR report = 'all' THEN NULL ELSE report END AS f_report,
           CASE WHEN region IS NULL OR region = '' OR region = 'all' THEN NULL ELSE region END AS f_region,
           CASE WHEN route IS NULL OR route = '' OR route = 'all' THEN NULL ELSE route END AS f_route,
           NOT (bbox_id IS NULL OR bbox_id = '' OR bbox_id = 'all') AS box_on,
           CASE WHEN regexp_full_match(trim(bbox_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(bbox_id) AS BIGINT) END AS f_box
    FROM api_requests WHERE endpoint = 'report_weekly_average'
)
SELECT l.request_id, r.*
FROM lookups l JOIN report r
  ON (l.f_report IS NULL OR r.report = l.f_report)
 AND (l.f_region IS NULL OR r.region = l.f_region)
 AND (l.f_route IS NULL OR r.route = l.f_route)
 AND (NOT l.box_on OR r.bounding_box_id = l.f_box)
