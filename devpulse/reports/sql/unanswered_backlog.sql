WITH sightings AS {{question_sightings}},
states AS (
    SELECT w.week_start, first(tag ORDER BY number) AS tag,
        last(is_answered IS NOT TRUE ORDER BY number) AS is_open
    FROM (SELECT DISTINCT week_start FROM sightings) w
    JOIN sightings s ON s.week_start <= w.week_start
    GROUP BY w.week_start, question_id
), counts AS (
    SELECT tag, week_start, count(*) AS seen_count, count(*) FILTER (is_open) AS open_count
    FROM states GROUP BY tag, week_start
)
SELECT *,
    open_count - lag(open_count, 1, 0) OVER (PARTITION BY tag ORDER BY week_start) AS open_change
FROM counts
