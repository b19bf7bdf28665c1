-- The correlation of the enclosing query's repos and questions, within each run_date.
SELECT r.run_date, m.language,
    try_cast(round(100 * star_sum / star_count) / 100 AS DECIMAL(10, 2)) AS avg_stars,
    total_commits, question_count, avg_answers, avg_score, answer_ratio,
    try_cast(round(1e4 * question_count * star_count / nullif(star_sum, 0)) / 1e4
        AS DECIMAL(10, 4)) AS questions_per_star,
    try_cast(round(100 * total_commits / question_count) / 100 AS DECIMAL(10, 2))
        AS commits_per_question
FROM (
    SELECT run_date, language, sum(stars) AS star_sum, count(stars) AS star_count,
        sum(total_commits_last_year)::BIGINT AS total_commits
    FROM repos GROUP BY run_date, language
) r
JOIN language_tags m ON m.language = trim(lower(r.language), {{white_space}})
JOIN (
    SELECT run_date, tags, count(*) AS question_count,
        try_cast(round(100 * sum(answer_count) / count(answer_count)) / 100 AS DECIMAL(10, 2))
            AS avg_answers,
        try_cast(round(100 * sum(score) / count(score)) / 100 AS DECIMAL(10, 2)) AS avg_score,
        (round(1e4 * count(*) FILTER (is_answered) / count(*)) / 1e4)::DECIMAL(10, 4)
            AS answer_ratio
    FROM questions GROUP BY run_date, tags
) q ON q.run_date = r.run_date AND m.tag = trim(lower(q.tags), {{white_space}})
