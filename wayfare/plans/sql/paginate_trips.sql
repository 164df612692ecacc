-- Each paging request's page of trips ordered by id (page below 1 is 1; size 0 or below: no rows).
WITH params AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(trim(page), '[+-]?[0-9]+') THEN TRY_CAST(trim(page) AS BIGINT) END AS p,
           CASE WHEN regexp_full_match(trim(per_page), '[+-]?[0-9]+') THEN TRY_CAST(trim(per_page) AS BIGINT) END AS n
    FROM api_requests WHERE endpoint = 'trips'
),
pages AS (
    SELECT request_id, greatest(coalesce(p, 1), 1) AS page, coalesce(n, 10) AS per_page FROM params
),
ranked AS (
    SELECT row_number() OVER (ORDER BY id) AS rank, * FROM trips
)
SELECT q.request_id, q.page, r.rank, r.id, r.region, r.origin_x, r.origin_y, r.destination_x,
       r.destination_y, r.datetime, r.datasource
FROM pages q JOIN ranked r
  ON q.per_page > 0
 AND r.rank BETWEEN (q.page - 1) * q.per_page + 1 AND q.page * q.per_page
