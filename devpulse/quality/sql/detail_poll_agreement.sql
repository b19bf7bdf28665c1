WITH compared AS (
    SELECT run_date, snapshot_id, (epoch_us(d.fetched_at) - epoch_us(s.fetched_at)) / 3.6e9 AS age,
        (doc ->> 'stargazers_count')::BIGINT AS sent_stars, doc ->> 'language' AS sent_language,
        10 * abs(sent_stars - s.stars) > greatest(sent_stars, s.stars) AS stars_differ,
        trim(lower(sent_language), {{white_space}}) <> language_key AS languages_differ
    FROM {{parsed_details}} d
    LEFT JOIN {{repo_sightings}} s ON s.repository = d.repository AND s.fetched_at <= d.fetched_at
    WHERE is_good
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY number DESC) = 1
)
SELECT run_date, count(*) AS details, count(snapshot_id) AS compared, avg(age) AS mean_age_hours,
    count(*) FILTER (stars_differ) AS stars_disagree,
    count(*) FILTER (languages_differ) AS languages_disagree,
    count(*) - count(sent_stars) AS stars_absent,
    count(*) - count(sent_language) AS languages_absent
FROM compared GROUP BY run_date
