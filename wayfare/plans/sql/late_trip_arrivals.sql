-- Trips first ingested by a run although their time, read as UTC, precedes the run before it.
WITH runs AS (
    SELECT DISTINCT ingestion_timestamp AS run FROM trip_snapshots
),
firsts AS (
    SELECT id, region, datetime, ingestion_timestamp AS first_run
    FROM trip_snapshots
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp) = 1
),
previous AS (
    SELECT f.*, (SELECT max(run) FROM runs WHERE run < f.first_run) AS previous_run FROM firsts f
)
SELECT id, region, datetime, first_run, previous_run,
       (epoch_us(previous_run) - epoch_us(datetime)) / 3600000000.0 AS lag_hours
FROM previous
WHERE previous_run IS NOT NULL AND datetime IS NOT NULL AND epoch_us(datetime) < epoch_us(previous_run)
