SELECT timezone('UTC', fetched_at)::DATE AS fetch_date, count(*) AS rows_read,
    count(DISTINCT snapshot_id) AS rows_written, count(DISTINCT question_id) AS question_count,
    count(DISTINCT snapshot_id) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 86400000000)
        AS late_rows
FROM question_snapshots GROUP BY fetch_date
