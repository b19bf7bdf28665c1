-- Distinct repository snapshots with their normalized language, week and place in time.
SELECT *, trim(lower(language), {{white_space}}) AS language_key,
    date_trunc('week', timezone('UTC', fetched_at)::DATE + 1)::DATE - 1 AS week_start,
    row_number() OVER (PARTITION BY repository ORDER BY fetched_at, snapshot_id) AS number,
    number = count(*) OVER (PARTITION BY repository) AS is_latest
FROM (SELECT DISTINCT * FROM repo_snapshots)
