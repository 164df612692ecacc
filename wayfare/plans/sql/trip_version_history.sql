WITH runs AS (
    SELECT ingestion_timestamp, row_number() OVER (ORDER BY ingestion_timestamp) AS run
    FROM (SELECT DISTINCT ingestion_timestamp FROM trip_snapshots)
), held AS (
    SELECT DISTINCT id, region, origin_x, origin_y, destination_x, destination_y, datetime, datasource, ingestion_timestamp, run
    FROM trip_snapshots JOIN runs USING (ingestion_timestamp)
), stretches AS (
    -- Within equal values, run minus position is the same for successive runs.
    SELECT *, run - row_number() OVER (
        PARTITION BY id, region, origin_x, origin_y, destination_x, destination_y, datetime, datasource ORDER BY run
    ) AS stretch
    FROM held
)
SELECT id, region, origin_x, origin_y, destination_x, destination_y, datetime, datasource,
       min(ingestion_timestamp) AS first_run, max(ingestion_timestamp) AS last_run, count(*) AS runs
FROM stretches
GROUP BY id, region, origin_x, origin_y, destination_x, destination_y, datetime, datasource, stretch
