SELECT repository, language, activity_score,
    rank() OVER (PARTITION BY language ORDER BY activity_score DESC) AS language_rank,
    rank() OVER (ORDER BY activity_score DESC) AS overall_rank,
    cume_dist() OVER (PARTITION BY language ORDER BY activity_score) AS language_percentile
FROM {{normalized_repos}} WHERE activity_score IS NOT NULL
