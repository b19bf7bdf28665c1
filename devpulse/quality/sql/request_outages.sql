WITH requests AS (
    SELECT source_table, floor(epoch(fetched_at) / 3600)::BIGINT AS hour, status
    FROM {{all_responses}}
), bad_hours AS (
    SELECT source_table, hour,
        hour - row_number() OVER (PARTITION BY source_table ORDER BY hour) AS outage
    FROM requests GROUP BY source_table, hour
    HAVING 2 * count(*) FILTER (status >= 400) > count(*)
), affected AS (
    SELECT *, count(*) OVER (PARTITION BY source_table, outage, status) AS with_status
    FROM requests JOIN bad_hours USING (source_table, hour)
)
SELECT source_table, to_timestamp(3600 * min(hour)) AS started_at,
    to_timestamp(3600 * (max(hour) + 1)) AS ended_at, count(*) AS requests,
    count(*) FILTER (status >= 400) AS failures,
    first(status ORDER BY with_status DESC, status) FILTER (status >= 400) AS main_status
FROM affected GROUP BY source_table, outage
