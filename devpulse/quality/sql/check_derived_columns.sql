WITH pairs(column_name, stored, derived) AS (
    SELECT 'stars_forks_ratio', stars_forks_ratio,
        try_cast(round(1e2 * stars / if(forks = 0, 1, forks)) / 100 AS DECIMAL(10, 2))
    FROM stored_popular WHERE stars IS NOT NULL AND forks IS NOT NULL
    UNION ALL
    SELECT 'commits_per_star', commits_per_star,
        try_cast(if(stars > 0, round(1e4 * total_commits_last_year / stars) / 1e4, 0)
            AS DECIMAL(10, 4))
    FROM stored_repos WHERE total_commits_last_year IS NOT NULL AND stars IS NOT NULL
    UNION ALL
    SELECT 'activity_score', activity_score,
        try_cast(round(0.6 * avg_weekly_commits + 0.4 * open_issues, 2) AS DECIMAL(10, 2))
    FROM stored_repos WHERE avg_weekly_commits IS NOT NULL AND open_issues IS NOT NULL
    UNION ALL
    SELECT 'answer_ratio', answer_ratio,
        try_cast(if(view_count > 0, round(1e4 * answer_count / view_count) / 1e4, 0)
            AS DECIMAL(10, 4))
    FROM stored_questions WHERE answer_count IS NOT NULL AND view_count IS NOT NULL
), checks(table_name, column_name) AS (
    VALUES ('stored_popular', 'stars_forks_ratio'), ('stored_repos', 'commits_per_star'),
        ('stored_repos', 'activity_score'), ('stored_questions', 'answer_ratio')
)
SELECT table_name, checks.column_name, count(pairs.column_name) AS checked_rows,
    count(*) FILTER (stored IS NULL AND derived IS NOT NULL) AS missing_values,
    count(*) FILTER (stored IS NOT NULL AND stored IS DISTINCT FROM derived) AS wrong_values,
    max(abs(stored - derived))::DOUBLE AS largest_error
FROM checks LEFT JOIN pairs USING (column_name)
GROUP BY table_name, checks.column_name
