-- Trips whose values differ between one run and the next run holding them.
WITH versions AS (
    SELECT DISTINCT ON (id, ingestion_timestamp) * FROM trip_snapshots
),
paired AS (
    SELECT id, ingestion_timestamp AS from_run,
           lead(ingestion_timestamp) OVER w AS to_run,
           region, lead(region) OVER w AS n_region,
           origin_x, lead(origin_x) OVER w AS n_origin_x,
           origin_y, lead(origin_y) OVER w AS n_origin_y,
           destination_x, lead(destination_x) OVER w AS n_destination_x,
           destination_y, lead(destination_y) OVER w AS n_destination_y,
           datetime, lead(datetime) OVER w AS n_datetime,
           datasource, lead(datasource) OVER w AS n_datasource
    FROM versions
    WINDOW w AS (PARTITION BY id ORDER BY ingestion_timestamp)
),
listed AS (
    SELECT *, concat_ws(',',
        CASE WHEN region IS DISTINCT FROM n_region THEN 'region' END,
        CASE WHEN origin_x IS DISTINCT FROM n_origin_x THEN 'origin_x' END,
        CASE WHEN origin_y IS DISTINCT FROM n_origin_y THEN 'origin_y' END,
        CASE WHEN destination_x IS DISTINCT FROM n_destination_x THEN 'destination_x' END,
        CASE WHEN destination_y IS DISTINCT FROM n_destination_y THEN 'destination_y' END,
        CASE WHEN datetime IS DISTINCT FROM n_datetime THEN 'datetime' END,
        CASE WHEN datasource IS DISTINCT FROM n_datasource THEN 'datasource' END) AS changed
    FROM paired
    WHERE to_run IS NOT NULL
)
SELECT id, from_run, to_run, changed, datasource AS old_datasource, n_datasource AS new_datasource,
       datetime AS old_datetime, n_datetime AS new_datetime
FROM listed
WHERE changed <> ''
