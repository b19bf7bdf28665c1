SELECT name, p.language, p.stars AS stored_stars, s.stars AS current_stars, fetched_at AS seen_at,
    s.stars::BIGINT - p.stars AS star_change,
    if(p.stars IS NULL, NULL, rank() OVER (
        PARTITION BY p.language ORDER BY p.stars DESC NULLS LAST))::INT AS stored_rank,
    if(coalesce(s.stars, p.stars) IS NULL, NULL, rank() OVER (
        PARTITION BY p.language ORDER BY coalesce(s.stars, p.stars) DESC NULLS LAST))::INT
        AS current_rank
FROM stored_popular p
LEFT JOIN (
    SELECT * FROM {{repo_sightings}} WHERE stars IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repository ORDER BY number DESC) = 1
) s ON s.repository = p.name
