-- Distinct detail responses with their fields and defaults.
SELECT *,
    coalesce(json_type(doc) = 'OBJECT' AND (doc ->> 'message') IS NULL, false) AS is_good,
    coalesce((doc ->> 'stargazers_count')::INT, 0) AS stars,
    coalesce((doc ->> 'forks_count')::INT, 0) AS forks,
    coalesce((doc ->> 'open_issues_count')::INT, 0) AS open_issues,
    coalesce(doc ->> 'language', 'Unknown') AS language,
    timezone('UTC', try_strptime(doc ->> 'updated_at', '%Y-%m-%dT%H:%M:%SZ')) AS last_updated
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM detail_responses)
