WITH edits AS (
    SELECT question_id, list_distinct(tags) AS after,
        lag(list_distinct(tags)) OVER (PARTITION BY question_id ORDER BY number) AS before
    FROM {{question_sightings}} WHERE tags IS NOT NULL
), changes AS (
    SELECT question_id, tag, list_contains(after, tag) AS is_added
    FROM (SELECT *, unnest(list_concat(before, after)) AS tag FROM edits WHERE before IS NOT NULL)
    WHERE list_contains(before, tag) <> list_contains(after, tag)
)
SELECT tag, count(*) FILTER (is_added) AS times_added,
    count(*) FILTER (NOT is_added) AS times_removed, count(DISTINCT question_id) AS question_count
FROM changes GROUP BY tag
