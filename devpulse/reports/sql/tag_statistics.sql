SELECT tag, count(*) AS question_count, count(*) FILTER (tag_count = 1) AS sole_count,
    sum(view_count)::BIGINT AS total_views, avg(answer_count) AS avg_answers,
    avg(score) AS avg_score, count(*) FILTER (is_answered) / count(*) AS answered_share
FROM (SELECT *, count(*) OVER (PARTITION BY question_id) AS tag_count FROM {{question_tags}})
GROUP BY tag
