-- The questions first seen within a day, with the hours until an answer and until last seen.
WITH sightings AS {{question_sightings}}
SELECT tag, (epoch_us(answered_at) - epoch_us(created_at)) / 3.6e9 AS wait,
    (epoch_us(last_seen) - epoch_us(created_at)) / 3.6e9 AS watched
FROM sightings
JOIN (
    SELECT question_id, min(fetched_at) FILTER (answer_count > 0) AS answered_at,
        max(fetched_at) AS last_seen
    FROM sightings GROUP BY question_id
) USING (question_id)
WHERE number = 1 AND epoch_us(fetched_at) - epoch_us(created_at) BETWEEN 0 AND 86400000000
