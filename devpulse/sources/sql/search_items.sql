-- Every item of every successful search.
SELECT response_id, run_date, fetched_at, language, item_index::INT AS item_index,
    item ->> 'full_name' AS name,
    (item ->> 'stargazers_count')::INT AS stars,
    (item ->> 'forks_count')::INT AS forks,
    (item ->> 'open_issues_count')::INT AS open_issues,
    timezone('UTC', try_strptime(item ->> 'updated_at', '%Y-%m-%dT%H:%M:%SZ')) AS last_updated
FROM (
    SELECT response_id, run_date, fetched_at, language,
        unnest(json_extract(doc, '$.items[*]')) AS item,
        generate_subscripts(json_extract(doc, '$.items[*]'), 1) - 1 AS item_index
    FROM {{parsed_searches}}
    WHERE status = 200
)
