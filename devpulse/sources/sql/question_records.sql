-- The typed fields of each hand-off record, and the reason why it cannot be loaded.
WITH split AS (
    SELECT record_id, csv_text,
        regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){9}') AS is_complete,
        [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
            AS texts,
        [trim(field, {{white_space}}) FOR field IN texts] AS numbers,
        [CASE WHEN regexp_full_match(field, '[+-]?\d+') THEN field END FOR field IN numbers]
            AS integers
    FROM question_csv
    WHERE csv_text IS DISTINCT FROM 'question_id,title,tags,view_count,answer_count,score,'
        || 'creation_date,is_answered,answer_ratio'
)
SELECT record_id, csv_text,
    try_cast(integers[1] AS BIGINT) AS question_id, texts[2] AS title, texts[3] AS tags,
    try_cast(integers[4] AS INT) AS view_count,
    try_cast(integers[5] AS INT) AS answer_count,
    try_cast(integers[6] AS INT) AS score,
    CASE WHEN regexp_full_match(texts[7], '\d{4}-\d\d-\d\d') AND texts[7] NOT LIKE '0000%'
        THEN try_cast(texts[7] AS DATE) END AS creation_date,
    lower(texts[8]) = 'true' AS is_answered,
    CASE WHEN regexp_full_match(numbers[9], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(round(try_cast(numbers[9] AS DECIMAL(38, 25)), 4) AS DECIMAL(10, 4))
    END AS answer_ratio,
    CASE
        WHEN is_complete IS NOT TRUE THEN 'record'
        WHEN question_id IS NULL THEN 'question_id'
        WHEN view_count IS NULL THEN 'view_count'
        WHEN answer_count IS NULL THEN 'answer_count'
        WHEN score IS NULL THEN 'score'
        WHEN creation_date IS NULL THEN 'creation_date'
        WHEN answer_ratio IS NULL THEN 'answer_ratio'
    END AS reason
FROM split
