SELECT source_table, response_id, request_key, status,
    CASE
        WHEN source_table = 'commit_responses' AND status = 202 THEN 'pending'
        WHEN status <> 200 THEN 'status'
        WHEN doc IS NULL THEN 'unreadable'
        WHEN (doc ->> 'message') IS NOT NULL THEN 'message'
        WHEN CASE source_table
            WHEN 'commit_responses' THEN json_type(doc) = 'ARRAY'
            WHEN 'detail_responses' THEN json_type(doc) = 'OBJECT'
            ELSE json_type(doc, '$.items') = 'ARRAY'
        END IS NOT TRUE THEN 'shape'
    END AS reason,
    coalesce(doc ->> 'message', doc ->> 'error_message') AS message, body
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM {{all_responses}})
WHERE reason IS NOT NULL
