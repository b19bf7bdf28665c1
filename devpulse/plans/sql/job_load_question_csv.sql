SELECT * EXCLUDE (record_id, csv_text, reason) FROM {{question_records}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY record_id) = 1
