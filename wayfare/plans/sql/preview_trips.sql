-- The 20 trips with the smallest ids.
SELECT * FROM trips ORDER BY id LIMIT 20
