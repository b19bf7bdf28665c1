SELECT coalesce(chains.current_name, repository) AS current_name,
    count(*) OVER names AS stored_names, min(id) OVER names AS first_id,
    repository AS newest_stored_name, language, stars, activity_score, analysis_date
FROM stored_repos LEFT JOIN {{repo_rename_chains}} chains USING (repository)
WINDOW names AS (PARTITION BY coalesce(chains.current_name, repository))
QUALIFY row_number() OVER (names ORDER BY analysis_date DESC NULLS LAST, id DESC) = 1
