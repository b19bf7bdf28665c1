SELECT language, avg_stars, total_commits, question_count, avg_answers, avg_score,
    answered_share AS answer_ratio, question_count / nullif(avg_stars, 0) AS questions_per_star,
    total_commits / question_count AS commits_per_question
FROM language_tags
JOIN (
    SELECT language, avg(stars) AS avg_stars, sum(total_commits_last_year)::BIGINT AS total_commits
    FROM {{normalized_repos}} GROUP BY language
) USING (language)
JOIN {{tag_statistics}} USING (tag)
