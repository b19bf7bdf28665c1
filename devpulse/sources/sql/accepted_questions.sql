-- Accepted question items in the form of the stored table.
SELECT run_date, fetched_at, response_id, item_index, question_id,
    coalesce(title, '') AS title,
    coalesce(array_to_string([tag FOR tag IN tags IF tag IS NOT NULL], ','), '') AS tags,
    coalesce(view_count, 0) AS view_count,
    coalesce(answer_count, 0) AS answer_count,
    coalesce(score, 0) AS score,
    creation_date,
    coalesce(is_answered, false) AS is_answered,
    try_cast(if(view_count > 0, round(1e4 * coalesce(answer_count, 0) / view_count) / 1e4, 0)
        AS DECIMAL(10, 4)) AS answer_ratio
FROM (SELECT * EXCLUDE (tag) FROM {{question_items}})
WHERE is_accepted
