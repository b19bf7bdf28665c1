WITH questions AS (
    SELECT trim(lower(tags), {{white_space}}) AS whole,
        [trim(piece, {{white_space}}) FOR piece IN string_split(lower(tags), ',')] AS pieces
    FROM stored_questions
), counted AS (
    SELECT language, tag, coalesce(repos, 0) AS repo_count,
        (SELECT count(*) FROM questions WHERE whole = tag) AS sole_questions,
        (SELECT count(*) FROM questions WHERE list_contains(pieces, tag)) AS tagged_questions
    FROM (SELECT language, count(*) AS repos FROM {{normalized_repos}} GROUP BY language)
    FULL JOIN language_tags USING (language)
)
SELECT *,
    CASE
        WHEN tag IS NULL THEN 'unmapped'
        WHEN repo_count = 0 THEN 'no_repos'
        WHEN sole_questions = 0 THEN 'no_questions'
        ELSE 'matched'
    END AS coverage
FROM counted
