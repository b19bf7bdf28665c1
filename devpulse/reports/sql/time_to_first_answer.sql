SELECT tag, count(*) AS question_count, count(wait) AS answered_count, avg(wait) AS mean_hours,
    median(wait) AS median_hours
FROM {{answer_waits}} GROUP BY tag
