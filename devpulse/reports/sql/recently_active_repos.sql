SELECT row_number() OVER (ORDER BY last_updated DESC NULLS LAST, repository)::INT AS place,
    repository, language, stars, last_updated, pushed_at
FROM {{repo_sightings}}
WHERE is_latest AND stars > 1000 AND pushed_at > TIMESTAMPTZ '2024-12-01 00:00:00+00'
QUALIFY place <= 75
