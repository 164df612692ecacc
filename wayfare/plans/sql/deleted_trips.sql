-- Raw-layer trips whose id is gone from the source table, as last ingested.
SELECT id, ingestion_timestamp AS last_run, region, datasource
FROM trip_snapshots
WHERE id NOT IN (SELECT id FROM trips)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC) = 1
