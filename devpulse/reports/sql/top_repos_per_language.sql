SELECT language_key AS language,
    row_number() OVER (PARTITION BY language_key ORDER BY stars DESC, repository)::INT AS place,
    repository AS name, stars, forks, open_issues, last_updated,
    try_cast(round(1e2 * stars / if(forks = 0, 1, forks)) / 100 AS DECIMAL(10, 2))
        AS stars_forks_ratio
FROM {{repo_sightings}}
WHERE is_latest AND stars > 1000 AND language_key IN (
    -- The tracked languages.
    'python', 'javascript', 'java', 'go', 'typescript', 'c++', 'c#', 'ruby', 'rust', 'kotlin',
    'php', 'swift', 'scala', 'dart', 'shell', 'r', 'elixir', 'haskell', 'objective-c', 'perl'
)
QUALIFY place <= 20
