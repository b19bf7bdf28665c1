WITH weeks AS (
    SELECT repository, week, day, sum(commits) > 0 AS is_active,
        row_number() OVER (PARTITION BY repository ORDER BY week) AS place
    FROM {{latest_commit_entries}} GROUP BY repository, week, day
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY repository, is_active ORDER BY week) AS run
    FROM weeks
)
SELECT repository, count(*)::INT AS week_count, (count(*) FILTER (is_active))::INT AS active_weeks,
    max(if(is_active, size, 0))::INT AS longest_active,
    max(if(is_active, 0, size))::INT AS longest_idle,
    (count(*) - max(if(is_active, place, 0)))::INT AS trailing_idle,
    max(day) FILTER (is_active) AS last_active_week
FROM (SELECT *, count(*) OVER (PARTITION BY repository, is_active, run) AS size FROM runs)
GROUP BY repository
