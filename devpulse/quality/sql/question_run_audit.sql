WITH items AS (
    SELECT *, min(run_date) FILTER (is_accepted) OVER (PARTITION BY question_id) AS first_run
    FROM {{question_items}}
), runs AS (
    SELECT run_date, count(*) AS responses,
        count(*) FILTER (json_type(doc, '$.items') = 'ARRAY') AS usable_responses
    FROM {{parsed_questions}} GROUP BY run_date
)
SELECT run_date, responses, usable_responses, count(item_index) AS item_count,
    count(*) FILTER (NOT is_accepted) AS rejected_items,
    count(*) FILTER (is_accepted) - count(DISTINCT question_id) FILTER (is_accepted)
        AS repeated_items,
    count(DISTINCT question_id) FILTER (is_accepted) AS loaded_rows,
    count(DISTINCT question_id) FILTER (is_accepted AND run_date = first_run) AS new_questions
FROM runs LEFT JOIN items USING (run_date)
GROUP BY run_date, responses, usable_responses
