SELECT repository, analysis_date AS run_date, language, stars, avg_weekly_commits, open_issues,
    activity_score, lag(analysis_date) OVER runs AS previous_run,
    activity_score - lag(activity_score) OVER runs AS score_change
FROM {{analysed_runs}} WHERE reason IS NULL
WINDOW runs AS (PARTITION BY repository ORDER BY analysis_date)
