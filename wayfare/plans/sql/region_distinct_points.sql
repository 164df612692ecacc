-- Usable trips, distinct points and possible route count per region.
WITH usable AS (
    SELECT * FROM trips
    WHERE region IS NOT NULL AND origin_x IS NOT NULL AND origin_y IS NOT NULL
      AND destination_x IS NOT NULL AND destination_y IS NOT NULL
)
SELECT region, count(*) AS usable,
       count(DISTINCT (origin_x, origin_y, destination_x, destination_y)) AS distinct_points,
       CAST(least(5, count(DISTINCT (origin_x, origin_y, destination_x, destination_y))) AS INTEGER) AS k
FROM usable
GROUP BY region
