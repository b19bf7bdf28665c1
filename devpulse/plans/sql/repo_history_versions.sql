WITH kept AS (
    SELECT *, (language, stars, forks, open_issues) AS state FROM repo_snapshots
    QUALIFY row_number() OVER (PARTITION BY repository, fetched_at ORDER BY snapshot_id DESC) = 1
), marked AS (
    SELECT *,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY repository ORDER BY fetched_at)
            AS starts
    FROM kept
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY repository ORDER BY fetched_at) AS version
    FROM marked
)
SELECT repository, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY repository ORDER BY version) AS valid_to,
    language, stars, forks, open_issues, count(*) AS sightings
FROM numbered GROUP BY repository, version, language, stars, forks, open_issues
