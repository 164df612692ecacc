-- Regions where the datasource is 'cheap_mobile' in any letter case, largest count first.
SELECT region, count(*) AS occurrences
FROM trips
WHERE lower(datasource) = 'cheap_mobile'
GROUP BY region
ORDER BY occurrences DESC, region ASC NULLS FIRST
