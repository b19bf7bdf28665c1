WITH runs AS (SELECT analysis_date AS run_date, repository, reason FROM {{analysed_runs}})
SELECT *, (
    SELECT min(run_date) FROM runs later
    WHERE later.repository = runs.repository AND later.run_date > runs.run_date
        AND later.reason IS NULL
) AS recovered_on
FROM runs WHERE reason IS NOT NULL
