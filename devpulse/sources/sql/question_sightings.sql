-- Distinct question snapshots with their day, week and place in time.
SELECT *, timezone('UTC', fetched_at)::DATE AS fetch_date,
    date_trunc('week', fetch_date + 1)::DATE - 1 AS week_start,
    epoch_us(landed_at) - epoch_us(fetched_at) > 86400000000 AS is_late,
    row_number() OVER (PARTITION BY question_id ORDER BY fetched_at, snapshot_id) AS number,
    number = count(*) OVER (PARTITION BY question_id) AS is_latest
FROM (SELECT DISTINCT * FROM question_snapshots)
