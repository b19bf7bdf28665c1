SELECT language_key AS language, count(*) AS repo_count,
    count(*) FILTER (stars > 1000) AS popular_count, avg(stars) AS avg_stars,
    sum(coalesce(open_issues, 0))::BIGINT AS total_open_issues
FROM {{repo_sightings}} WHERE is_latest GROUP BY language_key
