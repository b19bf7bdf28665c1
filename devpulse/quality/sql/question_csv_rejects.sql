SELECT record_id, reason, csv_text FROM {{question_records}} WHERE reason IS NOT NULL
