WITH keys(table_name, key_column, key) AS (
    SELECT 'stored_popular', 'name', name FROM stored_popular
    UNION ALL SELECT 'stored_repos', 'repository', repository FROM stored_repos
    UNION ALL SELECT 'stored_repos', 'id', id::TEXT FROM stored_repos
    UNION ALL SELECT 'stored_questions', 'question_id', question_id::TEXT FROM stored_questions
    UNION ALL SELECT 'correlation_history', 'id', id::TEXT FROM correlation_history
), checks(table_name, key_column) AS (
    VALUES ('stored_popular', 'name'), ('stored_repos', 'repository'), ('stored_repos', 'id'),
        ('stored_questions', 'question_id'), ('correlation_history', 'id')
)
SELECT checks.table_name, checks.key_column, count(keys.table_name) AS row_count,
    row_count - count(key) AS null_keys, count(key) - count(DISTINCT key) AS repeated_rows,
    row_count = count(DISTINCT key) AS is_valid
FROM checks LEFT JOIN keys USING (table_name, key_column)
GROUP BY checks.table_name, checks.key_column
