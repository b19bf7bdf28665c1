SELECT *, median(commits) OVER (PARTITION BY repository) AS median_commits,
    commits / nullif(sum(commits) OVER (PARTITION BY repository), 0) AS year_share
FROM (
    SELECT repository, day AS week_start, sum(commits)::BIGINT AS commits
    FROM {{latest_commit_entries}} GROUP BY repository, day
)
QUALIFY commits >= 10 AND commits > 5 * median_commits
