-- Feed lines delivered more than once, with their number of copies.
SELECT region, origin_coord, destination_coord, datetime, datasource, count(*) AS copies
FROM trip_feed
GROUP BY region, origin_coord, destination_coord, datetime, datasource
HAVING count(*) >= 2
