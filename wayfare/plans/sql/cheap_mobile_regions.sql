-- Regions where the datasource is exactly 'cheap_mobile', largest count first.
SELECT region, count(*) AS occurrences
FROM trips
WHERE datasource = 'cheap_mobile'
GROUP BY region
ORDER BY occurrences DESC, region ASC NULLS FIRST
