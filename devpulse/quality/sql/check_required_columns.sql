SELECT unnest(['repository', 'stars', 'language']) AS column_name, true AS is_present, row_count,
    row_count - unnest(filled) AS null_count
FROM (
    SELECT count(*) AS row_count, [count(repository), count(stars), count(language)] AS filled
    FROM stored_repos
)
