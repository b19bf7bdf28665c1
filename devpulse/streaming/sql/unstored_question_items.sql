-- The accepted items of questions that are not stored. The feed holds one for each question.
SELECT question_id, creation_date, coalesce(title, '') AS title, tag, fetched_at
FROM {{question_items}}
WHERE is_accepted AND question_id NOT IN (SELECT question_id FROM stored_questions)
