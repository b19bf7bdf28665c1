-- Stored repositories with their language normalized.
SELECT * REPLACE (trim(lower(language), {{white_space}}) AS language) FROM stored_repos
