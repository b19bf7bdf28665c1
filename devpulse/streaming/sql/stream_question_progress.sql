SELECT question_id, count(*) AS sightings, min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen, min(fetched_at) FILTER (is_answered) AS answered_at,
    arg_max(view_count, number)::BIGINT - arg_min(view_count, number) AS views_gained,
    bool_or(is_latest AND is_answered IS TRUE) AS is_answered
FROM {{question_sightings}} GROUP BY question_id
