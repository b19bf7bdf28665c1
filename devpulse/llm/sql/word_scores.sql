-- Each document's log10 probability under smoothed word counts. A blank stands for its end.
WITH RECURSIVE checksums (doc_id, digits, step, crc) AS (
    -- The CRC-32 of the id's digits, one bit at a time.
    SELECT doc_id, doc_id::TEXT, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, digits, step + 1,
        xor(crc >> 1, 3988292384 * (xor(crc, ascii(digits[step // 8 + 1]) >> (step % 8)) & 1))
    FROM checksums WHERE step < 8 * length(digits)
), tokens AS MATERIALIZED (
    SELECT doc_id, xor(crc, 4294967295) % 10 = 0 AS held_out, unnest(words || [' ']) AS token
    FROM {{lowered_words}} JOIN checksums USING (doc_id) WHERE step = 8 * length(digits)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS total, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, total AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (total + 0.1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, total
