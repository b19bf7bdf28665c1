-- One row per stored question and distinct normalized tag.
SELECT DISTINCT * EXCLUDE (piece), trim(lower(piece), {{white_space}}) AS tag
FROM (
    SELECT * EXCLUDE (title, tags), unnest(string_split(tags, ',')) AS piece FROM stored_questions
)
WHERE tag <> ''
