WITH listings AS (
    SELECT DISTINCT language, run_date, name FROM {{search_items}}
    WHERE language IS NOT NULL AND name IS NOT NULL
        AND stars IS NOT NULL AND forks IS NOT NULL AND open_issues IS NOT NULL
), lists AS (
    SELECT language, run_date, list(name) AS names FROM listings GROUP BY language, run_date
), compared AS (
    SELECT *, lag(names, 1, []) OVER runs AS last_names,
        coalesce(flatten(list(names) OVER (runs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
            []) AS earlier_names
    FROM lists WINDOW runs AS (PARTITION BY language ORDER BY run_date)
)
SELECT language, run_date, len(names) AS listed, len(list_intersect(names, last_names)) AS stayed,
    listed - len(list_intersect(names, earlier_names)) AS first_listed,
    listed - stayed - first_listed AS returned, len(last_names) - stayed AS dropped
FROM compared
