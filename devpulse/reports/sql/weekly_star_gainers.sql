WITH gains AS (
    SELECT week_start, repository, stars, stars::BIGINT - lag(stars) OVER weeks AS gain,
        ((week_start - lag(week_start) OVER weeks) // 7)::INT AS weeks_apart
    FROM (
        SELECT repository, week_start, arg_max(stars, number) AS stars
        FROM {{repo_sightings}} WHERE stars IS NOT NULL GROUP BY repository, week_start
    )
    WINDOW weeks AS (PARTITION BY repository ORDER BY week_start)
)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, repository)::INT AS place,
    repository, stars, gain, weeks_apart
FROM gains WHERE gain > 0 QUALIFY place <= 10
