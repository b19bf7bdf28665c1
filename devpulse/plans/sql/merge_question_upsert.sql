WITH incoming AS (
    SELECT question_id, coalesce(title, '') AS title,
        coalesce(array_to_string([piece FOR piece IN tags IF piece IS NOT NULL], ','), '') AS tags,
        coalesce(view_count, 0) AS view_count, coalesce(answer_count, 0) AS answer_count,
        coalesce(score, 0) AS score, timezone('UTC', created_at)::DATE AS creation_date,
        coalesce(is_answered, false) AS is_answered,
        try_cast(if(view_count > 0, round(1e4 * coalesce(answer_count, 0) / view_count) / 1e4, 0)
            AS DECIMAL(10, 4)) AS answer_ratio
    FROM {{question_sightings}} WHERE is_latest
), same AS (SELECT * FROM incoming INTERSECT SELECT * FROM stored_questions)
SELECT *,
    CASE
        WHEN question_id IN (SELECT question_id FROM same) THEN 'unchanged'
        WHEN question_id IN (SELECT question_id FROM stored_questions) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM incoming
UNION ALL
SELECT *, 'kept' FROM stored_questions WHERE question_id NOT IN (SELECT question_id FROM incoming)
