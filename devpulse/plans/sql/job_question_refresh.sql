WITH refreshed AS (
    SELECT * EXCLUDE (run_date, fetched_at, response_id, item_index) FROM {{accepted_questions}}
    QUALIFY row_number() OVER (
        PARTITION BY question_id ORDER BY fetched_at, response_id, item_index) = 1
)
SELECT * FROM refreshed
UNION ALL
SELECT * FROM stored_questions WHERE NOT EXISTS (SELECT 1 FROM refreshed)
