SELECT question_id, count(*) AS item_count, count(DISTINCT tag) AS tag_count,
    count(DISTINCT (view_count, answer_count, score)) AS version_count, is_stored
FROM (
    SELECT *,
        coalesce(question_id IN (SELECT question_id FROM stored_questions), false) AS is_stored
    FROM {{question_items}}
)
GROUP BY question_id, is_stored
HAVING question_id IS NULL OR count(*) > 1 OR is_stored
