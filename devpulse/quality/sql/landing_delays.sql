SELECT source_table,
    floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 86400000000)::INT AS days_late,
    count(*) AS snapshot_count,
    sum(count(*)) OVER (PARTITION BY source_table ORDER BY days_late)
        / sum(count(*)) OVER (PARTITION BY source_table) AS landed_share
FROM (
    SELECT 'repo_snapshots' AS source_table, snapshot_id, fetched_at, landed_at FROM repo_snapshots
    UNION
    SELECT 'question_snapshots', snapshot_id, fetched_at, landed_at FROM question_snapshots
)
GROUP BY source_table, days_late
