WITH runs AS (SELECT DISTINCT run_date FROM search_responses WHERE language IS NULL),
versions AS (
    SELECT *, analysis_date AS written FROM {{analysed_runs}} WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT *, DATE '0001-01-01' AS written FROM stored_repos
), repos AS (
    SELECT * FROM runs JOIN versions ON written <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, repository ORDER BY written DESC) = 1
), daily AS (
    SELECT * EXCLUDE (run_date), run_date AS day FROM {{accepted_questions}}
    QUALIFY row_number() OVER (
        PARTITION BY run_date, question_id ORDER BY fetched_at, response_id, item_index) = 1
), days AS (
    SELECT run_date, (SELECT max(day) FROM daily WHERE day <= run_date) AS day FROM runs
), questions AS (
    SELECT * FROM days JOIN daily USING (day)
    UNION ALL BY NAME
    SELECT * FROM days JOIN stored_questions ON day IS NULL
)
SELECT * FROM {{correlation_by_run}}
