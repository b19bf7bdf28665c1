WITH repos AS (SELECT *, 0 AS run_date FROM stored_repos),
questions AS (SELECT *, 0 AS run_date FROM stored_questions)
SELECT * EXCLUDE (run_date) FROM {{correlation_by_run}}
