-- The dated entries of each repository's latest successful, non-empty commit document.
SELECT repository, entry.week, make_timestamp(entry.week * 1000000)::DATE AS day,
    coalesce(entry.total, 0) AS commits
FROM (
    SELECT repository, unnest(weeks) AS entry
    FROM (
        SELECT repository, weeks FROM {{parsed_commits}}
        WHERE status = 200 AND len(weeks) > 0
        QUALIFY row_number() OVER (
            PARTITION BY repository ORDER BY fetched_at DESC, response_id DESC) = 1
    )
)
WHERE entry.week IS NOT NULL
