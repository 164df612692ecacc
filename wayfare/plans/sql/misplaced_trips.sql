WITH points AS (
    SELECT id, region, 'origin' AS point, origin_x AS x, origin_y AS y FROM trips WHERE region IS NOT NULL
    UNION ALL
    SELECT id, region, 'destination', destination_x, destination_y FROM trips WHERE region IS NOT NULL
), middles AS (
    SELECT region, median(x) AS mid_x, median(y) AS mid_y FROM points GROUP BY region
)
SELECT id, region, point, x, y, abs(y - mid_x) <= 1 AND abs(x - mid_y) <= 1 AS swapped
FROM points JOIN middles USING (region)
WHERE x IS NOT NULL AND y IS NOT NULL AND (abs(x - mid_x) > 1 OR abs(y - mid_y) > 1)
