SELECT * FROM stored_popular
UNION ALL
SELECT name, language, stars, forks, open_issues, last_updated,
    try_cast(round(1e2 * stars / if(forks = 0, 1, forks)) / 100 AS DECIMAL(10, 2))
FROM {{search_items}}
WHERE language IS NOT NULL AND name IS NOT NULL AND name NOT IN (SELECT name FROM stored_popular)
    AND stars IS NOT NULL AND forks IS NOT NULL AND open_issues IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetched_at, response_id, item_index) = 1
