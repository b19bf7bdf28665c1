SELECT d.response_id AS detail_id, c.response_id AS commit_id, repository, stars, open_issues,
    total_commits,
    try_cast(round(0.6 * average + 0.4 * open_issues, 2) AS DECIMAL(10, 2)) AS activity_score
FROM {{parsed_details}} d JOIN {{parsed_commits}} c USING (repository)
WHERE is_good AND c.status = 200 AND json_type(c.doc) = 'ARRAY'
    AND abs(epoch_us(d.fetched_at) - epoch_us(c.fetched_at)) <= 900000000
