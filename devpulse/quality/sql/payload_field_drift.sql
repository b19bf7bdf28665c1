WITH documents AS (
    SELECT run_date, doc FROM {{parsed_details}} WHERE status = 200 AND json_type(doc) = 'OBJECT'
), uses AS (
    SELECT run_date, entry.key AS field_name, entry.type = 'NULL' AS is_null
    FROM documents, json_each(doc) entry
), runs AS (SELECT run_date, count(*) AS documents FROM documents GROUP BY run_date),
fields AS (SELECT field_name, min(run_date) AS first_run FROM uses GROUP BY field_name)
SELECT run_date, field_name, count(*) FILTER (NOT is_null) AS with_value,
    count(*) FILTER (is_null) AS with_null, documents - count(is_null) AS absent, first_run
FROM (SELECT * FROM runs, fields) LEFT JOIN uses USING (run_date, field_name)
GROUP BY run_date, field_name, documents, first_run
