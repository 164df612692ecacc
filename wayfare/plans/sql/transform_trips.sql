-- Newest version of each trip with its date and ISO week (no year).
SELECT id, region, origin_x, origin_y, destination_x, destination_y, datetime, datasource,
       ingestion_timestamp, CAST(datetime AS DATE) AS trip_date,
       CAST(weekofyear(datetime) AS INTEGER) AS trip_week
FROM trip_snapshots
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC) = 1
