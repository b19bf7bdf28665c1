WITH sightings AS {{repo_sightings}},
states AS (
    SELECT w.week_start, s.language_key AS language, coalesce(s.stars, 0) AS stars
    FROM (SELECT DISTINCT week_start FROM sightings) w
    JOIN sightings s ON s.week_start <= w.week_start
    QUALIFY row_number() OVER (PARTITION BY w.week_start, repository ORDER BY number DESC) = 1
)
SELECT week_start, language, count(*) AS repo_count, sum(stars)::BIGINT AS total_stars,
    count(*) FILTER (stars > 1000) AS popular_count,
    sum(stars) / nullif(sum(sum(stars)) OVER (PARTITION BY week_start), 0) AS star_share
FROM states GROUP BY week_start, language
