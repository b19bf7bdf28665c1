SELECT source_table, to_timestamp(900 * (floor(epoch(fetched_at) / 900) - back)) AS window_start,
    count(*) AS requests, count(*) FILTER (status >= 400) AS failures,
    failures >= 3 AND 2 * failures > requests AS is_alert
FROM (SELECT *, unnest(range(4)) AS back FROM {{all_responses}})
GROUP BY source_table, window_start
