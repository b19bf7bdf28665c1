WITH repos AS (
    SELECT language, stars::BIGINT AS stars, count(*) OVER (PARTITION BY language) AS size,
        row_number() OVER (PARTITION BY language ORDER BY stars DESC) AS place
    FROM {{normalized_repos}} WHERE stars >= 0
), compared AS (
    SELECT *, (
        SELECT sum(abs(other.stars - repos.stars)) FROM repos other
        WHERE other.language IS NOT DISTINCT FROM repos.language
    ) AS differences
    FROM repos
)
SELECT language, count(*) AS repo_count, median(stars) AS median_stars,
    sum(stars) FILTER (place <= ceil(size / 100)) / nullif(sum(stars), 0) AS top_share,
    sum(differences) / nullif(2 * count(*) * sum(stars), 0) AS gini
FROM compared GROUP BY language
