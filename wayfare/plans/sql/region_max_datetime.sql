-- Latest trip time per region.
SELECT region, max(datetime) AS datetime FROM trips GROUP BY region
