SELECT r.*, coalesce(q.question_count, 0) AS question_count, q.answer_ratio, h.questions_per_star
FROM (
    SELECT language, count(*) AS repo_count, avg(stars) AS avg_stars,
        avg(avg_weekly_commits) AS avg_commits
    FROM {{normalized_repos}} GROUP BY language
) r
LEFT JOIN (
    SELECT tag, count(*) AS question_count, avg(answer_ratio) AS answer_ratio
    FROM {{question_tags}} GROUP BY tag
) q ON q.tag = r.language
LEFT JOIN (
    SELECT trim(lower(language), {{white_space}}) AS language_key,
        questions_per_star::DOUBLE AS questions_per_star
    FROM correlation_history
    QUALIFY row_number() OVER (PARTITION BY language_key ORDER BY id DESC) = 1
) h ON h.language_key = r.language
