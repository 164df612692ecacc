-- The two regions with most trips; ties by region, NULL first.
SELECT region, count(*) AS occurrences
FROM trips
GROUP BY region
ORDER BY occurrences DESC, region ASC NULLS FIRST
LIMIT 2
