-- Every item of every question response, with its fields as sent.
SELECT response_id, run_date, fetched_at, tag, item_index,
    (item ->> 'question_id')::BIGINT AS question_id,
    item ->> 'title' AS title,
    from_json(item -> 'tags', '["VARCHAR"]') AS tags,
    (item ->> 'view_count')::INT AS view_count,
    (item ->> 'answer_count')::INT AS answer_count,
    (item ->> 'score')::INT AS score,
    make_timestamp((item ->> 'creation_date')::BIGINT * 1000000)::DATE AS creation_date,
    (item ->> 'is_answered')::BOOLEAN AS is_answered,
    question_id IS NOT NULL AND creation_date IS NOT NULL AS is_accepted
FROM (
    SELECT response_id, run_date, fetched_at, tag,
        unnest(json_extract(doc, '$.items[*]')) AS item,
        generate_subscripts(json_extract(doc, '$.items[*]'), 1) AS item_index
    FROM {{parsed_questions}}
)
