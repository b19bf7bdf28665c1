SELECT owner, count(*) AS repo_count, sum(coalesce(stars, 0))::BIGINT AS total_stars,
    sum(coalesce(total_commits_last_year, 0))::BIGINT AS total_commits,
    first(repository ORDER BY stars DESC NULLS LAST, repository) AS top_repository,
    count(DISTINCT language) AS language_count,
    first(language ORDER BY in_language DESC, language) FILTER (language IS NOT NULL)
        AS main_language
FROM (
    SELECT *, split_part(repository, '/', 1) AS owner,
        count(*) OVER (PARTITION BY owner, language) AS in_language
    FROM {{normalized_repos}}
)
GROUP BY owner
