WITH files AS (
    SELECT regexp_extract(source_file, '[0-9]{4}-[0-9]{2}') AS source_month, count(*) AS rows_loaded
    FROM trips
    GROUP BY 1
), last_attempts AS (
    SELECT strftime(logical_time, '%Y-%m') AS source_month, outcome,
           count(*) OVER (PARTITION BY source_month) AS attempts
    FROM load_runs
    QUALIFY row_number() OVER (
        PARTITION BY source_month ORDER BY started_at DESC NULLS LAST, attempt_id DESC
    ) = 1
)
SELECT source_month, 'yellow_taxi_' || replace(source_month, '-', '_') AS table_name,
       coalesce(attempts, 0) AS attempts, outcome AS last_outcome, rows_loaded
FROM files LEFT JOIN last_attempts USING (source_month)
WHERE source_month >= '2024-01' AND outcome IS DISTINCT FROM 'success'
