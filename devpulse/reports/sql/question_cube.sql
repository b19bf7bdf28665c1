WITH members AS (
    SELECT question_id, coalesce(language, 'other') AS language
    FROM stored_questions
    LEFT JOIN (
        SELECT question_id, language FROM {{question_tags}} JOIN language_tags USING (tag)
    ) USING (question_id)
    UNION SELECT question_id, 'all' FROM stored_questions
)
SELECT language, month_label, count(*) AS question_count,
    count(*) FILTER (is_answered) AS answered_count,
    sum(coalesce(view_count, 0))::BIGINT AS total_views, avg(score) AS avg_score
FROM members
JOIN (
    SELECT *, unnest([coalesce(strftime(creation_date, '%Y-%m'), 'unknown'), 'all']) AS month_label
    FROM stored_questions
) USING (question_id)
GROUP BY language, month_label
