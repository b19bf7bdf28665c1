WITH ends AS (
    SELECT tag, floor(coalesce(wait, watched) / 24)::INT AS age_days, wait IS NOT NULL AS by_answer
    FROM {{answer_waits}}
), days AS (
    SELECT tag, age_days,
        (SELECT count(*) FROM ends later WHERE later.tag = e.tag AND later.age_days >= e.age_days)
            AS waiting,
        count(*) FILTER (by_answer) AS answered, count(*) FILTER (NOT by_answer) AS lost
    FROM ends e GROUP BY tag, age_days
)
SELECT *,
    product(1 - answered / waiting) OVER (PARTITION BY tag ORDER BY age_days) AS unanswered_share
FROM days
