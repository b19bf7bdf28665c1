-- The distinct responses of all four tables.
SELECT 'search_responses' AS source_table, response_id, run_date, fetched_at,
    language AS request_key, status, body
FROM search_responses
UNION SELECT 'detail_responses', response_id, run_date, fetched_at, repository, status, body
FROM detail_responses
UNION SELECT 'commit_responses', response_id, run_date, fetched_at, repository, status, body
FROM commit_responses
UNION SELECT 'question_responses', response_id, run_date, fetched_at, tag, status, body
FROM question_responses
