-- The dashboard over all combinations of the enclosing query's repos, questions and history.
SELECT r.language, avg(r.stars) AS avg_stars, avg(r.avg_weekly_commits) AS avg_commits,
    count(q.question_id) AS question_count, avg(q.answer_ratio) AS answer_ratio,
    h.questions_per_star::DOUBLE AS questions_per_star
FROM repos r
LEFT JOIN (
    SELECT question_id, answer_ratio, unnest(list_distinct(string_split(tags, ', '))) AS piece
    FROM questions WHERE tags <> ''
) q ON q.piece = r.language
LEFT JOIN history h ON h.language = r.language
GROUP BY r.language, h.questions_per_star
