WITH weeks AS (
    SELECT floor((first(run_date ORDER BY place) - week_start) / 7)::INT AS age_weeks,
        last(total ORDER BY place) - first(total ORDER BY place) AS change,
        last(total ORDER BY place) AS commits
    FROM (
        SELECT repository, run_date, (fetched_at, response_id, position) AS place,
            make_timestamp(entry.week * 1000000)::DATE AS week_start,
            coalesce(entry.total, 0)::BIGINT AS total
        FROM (
            SELECT *, unnest(weeks) AS entry, generate_subscripts(weeks, 1) AS position
            FROM {{parsed_commits}} WHERE status = 200
        )
        WHERE entry.week IS NOT NULL
        QUALIFY position = max(position) OVER (PARTITION BY response_id, week_start)
    )
    GROUP BY repository, week_start HAVING count(DISTINCT run_date) > 1
)
SELECT age_weeks, count(*) AS week_count, count(*) FILTER (change <> 0) AS revised_count,
    sum(change)::BIGINT AS net_change, sum(abs(change)) / nullif(sum(commits), 0) AS relative_error
FROM weeks GROUP BY age_weeks
