WITH RECURSIVE parents AS (
    SELECT tag_a AS tag, first(tag_b ORDER BY together DESC, count_b DESC, tag_b) AS parent
    FROM {{tag_links}}
    WHERE (count_b > count_a OR count_b = count_a AND tag_b < tag_a)
        AND tag_a NOT IN (SELECT tag FROM language_tags)
    GROUP BY tag_a
), walks AS (
    SELECT DISTINCT tag, tag AS root, 0 AS hops FROM {{question_tags}}
    UNION ALL
    SELECT walks.tag, parent, hops + 1 FROM walks JOIN parents ON parents.tag = root
)
SELECT tag, parent, root, hops,
    (SELECT min(language) FROM language_tags m WHERE m.tag = root) AS language
FROM walks LEFT JOIN parents USING (tag)
WHERE root NOT IN (SELECT tag FROM parents)
