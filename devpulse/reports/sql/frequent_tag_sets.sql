WITH RECURSIVE tagged AS {{question_tags}},
subsets AS (
    SELECT question_id, is_answered, [tag] AS tags FROM tagged
    UNION ALL
    SELECT s.question_id, s.is_answered, list_append(s.tags, t.tag)
    FROM subsets s JOIN tagged t ON t.question_id = s.question_id AND t.tag > s.tags[-1]
)
SELECT array_to_string(tags, ',') AS tag_set, len(tags)::INT AS set_size,
    count(*) AS question_count, count(*) FILTER (is_answered) / count(*) AS answered_share
FROM subsets WHERE len(tags) > 1 GROUP BY tags
HAVING count(*) >= 3 AND 2000 * count(*) >= (SELECT count(DISTINCT question_id) FROM tagged)
