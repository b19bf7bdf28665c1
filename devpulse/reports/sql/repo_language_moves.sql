SELECT from_language, language_key AS to_language, count(*) AS moves,
    count(DISTINCT repository) AS repo_count, sum(coalesce(stars, 0))::BIGINT AS stars_moved,
    max(fetched_at) AS last_move_at
FROM (
    SELECT *, lag(language_key) OVER (PARTITION BY repository ORDER BY number) AS from_language
    FROM {{repo_sightings}} WHERE language_key <> ''
)
WHERE from_language <> language_key
GROUP BY from_language, language_key
