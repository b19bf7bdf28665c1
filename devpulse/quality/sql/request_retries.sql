WITH requests AS (
    SELECT source_table, first(status ORDER BY fetched_at, response_id) AS first_status,
        count(*) AS attempts,
        (min(epoch_us(fetched_at)) FILTER (status = 200) - min(epoch_us(fetched_at))) / 6e7 AS wait
    FROM {{all_responses}} WHERE source_table IN ('detail_responses', 'commit_responses')
    GROUP BY source_table, run_date, request_key
)
SELECT source_table, first_status, count(*) AS requests, count(*) FILTER (attempts > 1) AS retried,
    count(wait) AS recovered, avg(wait) AS mean_minutes_to_recover
FROM requests WHERE first_status <> 200 GROUP BY source_table, first_status
