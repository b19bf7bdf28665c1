SELECT repository, make_timestamp(entry.week * 1000000)::DATE AS week_start,
    last(coalesce(entry.total, 0) ORDER BY fetched_at, response_id, place) AS commits,
    count(DISTINCT coalesce(entry.total, 0)) > 1 AS is_revised
FROM (
    SELECT repository, fetched_at, response_id, unnest(weeks) AS entry,
        generate_subscripts(weeks, 1) AS place
    FROM {{parsed_commits}} WHERE status = 200
)
WHERE entry.week IS NOT NULL
GROUP BY repository, week_start
