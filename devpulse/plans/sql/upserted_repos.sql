-- The repository table after the activity job, without its ids.
SELECT * EXCLUDE (written) FROM (
    SELECT * EXCLUDE (reason), analysis_date AS written FROM {{analysed_runs}} WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (id) FROM stored_repos
)
QUALIFY row_number() OVER (PARTITION BY repository ORDER BY written DESC NULLS LAST) = 1
