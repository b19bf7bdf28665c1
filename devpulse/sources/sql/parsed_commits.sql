-- Distinct commit responses; weeks is null unless the body is a JSON array.
SELECT *,
    coalesce(list_sum([entry.total FOR entry IN weeks]), 0)::BIGINT AS total_commits,
    try_cast(coalesce(round(100 * total_commits / nullif(len(weeks), 0)) / 100, 0)
        AS DECIMAL(10, 2)) AS average
FROM (
    SELECT *, from_json(doc, '[{"total": "INT", "week": "BIGINT"}]') AS weeks
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM commit_responses)
)
