SELECT repository,
    coalesce(id, coalesce(max(id) OVER (), 0)
        + row_number() OVER (PARTITION BY id IS NULL ORDER BY first_seen, repository)) AS id,
    stored_repos.id IS NULL AS is_new, first_seen
FROM stored_repos
FULL JOIN (
    SELECT repository, min(fetched_at) AS first_seen FROM repo_snapshots GROUP BY repository
) USING (repository)
