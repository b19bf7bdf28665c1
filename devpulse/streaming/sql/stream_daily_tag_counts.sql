SELECT tag, fetch_date, count(*) AS snapshot_count, count(DISTINCT question_id) AS question_count,
    count(DISTINCT question_id) FILTER (is_answered) AS answered_count,
    count(*) FILTER (is_late) AS late_count
FROM {{question_sightings}} GROUP BY tag, fetch_date
