-- Distinct question responses; doc is the body where that is valid JSON.
SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM question_responses
