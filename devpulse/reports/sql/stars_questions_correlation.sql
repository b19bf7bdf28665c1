SELECT count(*) AS languages, nullif(corr(x, y), 'NaN') AS pearson,
    nullif(corr(x_rank, y_rank), 'NaN') AS spearman
FROM (
    SELECT avg_stars AS x, question_count AS y,
        rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
        rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_rank
    FROM {{correlation_by_any_tag}} WHERE avg_stars IS NOT NULL
)
