WITH repos AS (SELECT *, 0 AS run_date FROM {{upserted_repos}}),
questions AS (SELECT *, 0 AS run_date FROM {{job_question_refresh}}),
history AS (
    SELECT language, questions_per_star FROM correlation_history
    UNION ALL
    SELECT language, questions_per_star FROM {{correlation_by_run}}
)
SELECT * FROM {{dashboard_of_combinations}}
