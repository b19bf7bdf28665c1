SELECT response_id, item_index, nullif(language, '') AS language, name, stars, forks, open_issues,
    last_updated
FROM {{search_items}}
