SELECT tracked AS tag,
    row_number() OVER (PARTITION BY tracked ORDER BY created_at DESC, question_id)::INT AS place,
    question_id, title, created_at, is_answered
FROM {{question_sightings}}
JOIN (SELECT unnest(['python', 'javascript', 'java', 'docker']) AS tracked)
    ON list_contains(tags, tracked)
WHERE is_latest AND created_at IS NOT NULL
QUALIFY place <= 50
