WITH series AS {{weekly_commits_vs_questions}}
SELECT a.language, lag_weeks, count(b.question_count) AS pair_count,
    if(pair_count < 3, NULL, nullif(corr(a.commits / a.repo_count, b.question_count), 'NaN'))
        AS pearson
FROM (SELECT *, unnest(range(-4, 5))::INT AS lag_weeks FROM series) a
LEFT JOIN series b ON b.language = a.language AND b.week_start = a.week_start + 7 * lag_weeks
GROUP BY a.language, lag_weeks
