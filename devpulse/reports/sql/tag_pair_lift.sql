SELECT *,
    together * (SELECT count(DISTINCT question_id) FROM {{question_tags}}) / (count_a * count_b)
        AS lift,
    together / (count_a + count_b - together) AS jaccard
FROM {{tag_links}} WHERE tag_a < tag_b AND together >= 2
