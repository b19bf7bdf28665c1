WITH gone AS (
    SELECT repository, min(fetched_at) AS gone_since FROM detail_responses missing
    WHERE status = 404 AND NOT EXISTS (
        FROM {{parsed_details}} later
        WHERE is_good AND later.status = 200 AND later.repository = missing.repository
            AND (later.fetched_at, later.response_id) > (missing.fetched_at, missing.response_id)
    )
    GROUP BY repository
)
SELECT source_table, repository, language, stars,
    if(gone_since IS NULL, 'kept', 'retired') AS action, gone_since
FROM (
    SELECT 'stored_repos' AS source_table, repository, language, stars FROM stored_repos
    UNION ALL SELECT 'stored_popular', name, language, stars FROM stored_popular
)
LEFT JOIN gone USING (repository)
