WITH repos AS (SELECT * FROM stored_repos),
questions AS (SELECT * FROM stored_questions),
history AS (SELECT * FROM correlation_history)
SELECT * FROM {{dashboard_of_combinations}}
