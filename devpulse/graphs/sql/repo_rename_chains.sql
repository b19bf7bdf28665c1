WITH RECURSIVE renames AS (
    SELECT repository, last(doc ->> 'full_name' ORDER BY fetched_at, response_id) AS next_name
    FROM {{parsed_details}}
    WHERE status = 200 AND is_good AND (doc ->> 'full_name') IS NOT NULL
    GROUP BY repository HAVING next_name <> repository
), walks AS (
    SELECT repository, next_name AS current_name, [repository] AS visited FROM renames
    UNION ALL
    SELECT walks.repository, next_name, list_append(visited, current_name)
    FROM walks JOIN renames ON renames.repository = current_name
    WHERE NOT list_contains(visited, current_name)
)
SELECT repository, next_name, current_name, len(visited)::INT AS hops,
    current_name IS NULL AS in_loop
FROM renames
LEFT JOIN (
    SELECT * FROM walks WHERE current_name NOT IN (SELECT repository FROM renames)
) USING (repository)
