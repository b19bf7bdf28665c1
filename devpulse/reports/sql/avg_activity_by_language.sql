SELECT language, count(*) AS repo_count, avg(activity_score) AS avg_activity
FROM stored_repos GROUP BY language
