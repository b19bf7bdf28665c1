-- Each run's listed repositories with their figures, or the reason why they were skipped.
WITH listed AS (
    SELECT DISTINCT run_date, name AS repository FROM {{search_items}}
    WHERE language IS NULL AND name IS NOT NULL
), details AS (
    SELECT * FROM {{parsed_details}}
    QUALIFY row_number() OVER (
        PARTITION BY run_date, repository ORDER BY fetched_at DESC, response_id DESC) = 1
), commits AS (
    SELECT * FROM {{parsed_commits}}
    QUALIFY row_number() OVER (
        PARTITION BY run_date, repository ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT repository, stars, forks, try_cast(total_commits AS INT) AS total_commits_last_year,
    average AS avg_weekly_commits, open_issues, language, last_updated, run_date AS analysis_date,
    try_cast(if(stars > 0, round(1e4 * total_commits / stars) / 1e4, 0) AS DECIMAL(10, 4))
        AS commits_per_star,
    try_cast(round(0.6 * average + 0.4 * open_issues, 2) AS DECIMAL(10, 2)) AS activity_score,
    CASE
        WHEN details.response_id IS NULL THEN 'detail_missing'
        WHEN NOT is_good THEN 'detail_error'
        WHEN commits.response_id IS NULL THEN 'commits_missing'
        WHEN commits.status = 202 THEN 'commits_pending'
    END AS reason
FROM listed
LEFT JOIN details USING (run_date, repository)
LEFT JOIN commits USING (run_date, repository)
