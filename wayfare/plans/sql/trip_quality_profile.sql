-- NULL and distinct non-NULL values per trips column.
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count, count(DISTINCT id) AS distinct_count FROM trips
UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL), count(DISTINCT region) FROM trips
UNION ALL SELECT 'origin_x', count(*) FILTER (WHERE origin_x IS NULL), count(DISTINCT origin_x) FROM trips
UNION ALL SELECT 'origin_y', count(*) FILTER (WHERE origin_y IS NULL), count(DISTINCT origin_y) FROM trips
UNION ALL SELECT 'destination_x', count(*) FILTER (WHERE destination_x IS NULL), count(DISTINCT destination_x) FROM trips
UNION ALL SELECT 'destination_y', count(*) FILTER (WHERE destination_y IS NULL), count(DISTINCT destination_y) FROM trips
UNION ALL SELECT 'datetime', count(*) FILTER (WHERE datetime IS NULL), count(DISTINCT datetime) FROM trips
UNION ALL SELECT 'datasource', count(*) FILTER (WHERE datasource IS NULL), count(DISTINCT datasource) FROM trips
