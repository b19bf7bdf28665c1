WITH sightings AS {{repo_sightings}}
SELECT s.language_key AS language, w.week_start,
    count(*) FILTER (s.week_start = w.week_start) AS new_repos, count(*) AS total_repos,
    new_repos / lag(count(*)) OVER (PARTITION BY s.language_key ORDER BY w.week_start) AS growth
FROM (SELECT DISTINCT week_start FROM sightings) w
JOIN sightings s ON s.number = 1 AND s.week_start <= w.week_start
GROUP BY s.language_key, w.week_start
