WITH RECURSIVE tagged AS {{question_tags}},
strong AS (
    SELECT * FROM {{tag_links}}
    WHERE together >= 2 AND 10 * together >= count_a + count_b - together
), reached AS (
    SELECT tag, tag AS other FROM tagged
    UNION
    SELECT tag, tag_b FROM reached JOIN strong ON tag_a = other
), members AS (SELECT tag, min(other) AS family FROM reached GROUP BY tag)
SELECT * FROM members
JOIN (
    SELECT family, count(DISTINCT tag) AS family_size,
        count(DISTINCT question_id) AS family_questions
    FROM members JOIN tagged USING (tag) GROUP BY family
) USING (family)
