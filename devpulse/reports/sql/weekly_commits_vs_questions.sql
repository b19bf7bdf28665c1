SELECT language, week_start, repo_count, commits, question_count,
    commits / question_count AS commits_per_question
FROM (
    SELECT language, date_trunc('week', day + 1)::DATE - 1 AS week_start,
        count(DISTINCT repository) AS repo_count, sum(commits)::BIGINT AS commits
    FROM {{latest_commit_entries}} JOIN {{normalized_repos}} USING (repository)
    GROUP BY language, week_start
)
JOIN language_tags USING (language)
JOIN (
    SELECT tag, date_trunc('week', creation_date + 1)::DATE - 1 AS week_start,
        count(*) AS question_count
    FROM {{question_tags}} GROUP BY tag, week_start
) USING (tag, week_start)
