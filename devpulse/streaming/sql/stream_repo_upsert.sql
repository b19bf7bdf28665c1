SELECT repository, stars, forks, open_issues, language, last_updated, analysis_date
FROM (
    SELECT *, run_date AS analysis_date FROM {{parsed_details}} WHERE is_good
    UNION ALL BY NAME
    SELECT * FROM stored_repos
)
QUALIFY row_number() OVER (
    PARTITION BY repository ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1
