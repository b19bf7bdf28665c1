-- Each ordered pair of tags that share a question, with the questions of both and of each.
WITH tagged AS (
    SELECT question_id, tag, count(*) OVER (PARTITION BY tag) AS questions FROM {{question_tags}}
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together, a.questions AS count_a,
    b.questions AS count_b
FROM tagged a JOIN tagged b ON a.question_id = b.question_id AND a.tag <> b.tag
GROUP BY ALL
