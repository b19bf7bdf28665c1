SELECT * REPLACE (nullif(title, '') AS title, nullif(tags, '') AS tags) FROM stored_questions
