WITH weekly AS (
    SELECT tag, week_start, count(*) AS question_count
    FROM (
        SELECT unnest(list_distinct(tags)) AS tag,
            date_trunc('week', timezone('UTC', created_at)::DATE + 1)::DATE - 1 AS week_start
        FROM {{question_sightings}} WHERE is_latest AND created_at IS NOT NULL
    )
    GROUP BY tag, week_start
), rises AS (
    SELECT a.*, coalesce(b.question_count, 0) AS previous_count,
        a.question_count - previous_count AS rise
    FROM weekly a LEFT JOIN weekly b ON b.tag = a.tag AND b.week_start = a.week_start - 7
)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, tag)::INT AS place,
    tag, question_count, previous_count, rise
FROM rises WHERE rise > 0 QUALIFY place <= 10
