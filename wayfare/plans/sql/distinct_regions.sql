-- Every region value present, NULL included.
SELECT DISTINCT region FROM trips
