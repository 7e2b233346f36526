-- The versions that are plain positive numbers.
SELECT *, try_cast(version_no AS INT) AS number
FROM model_versions WHERE regexp_full_match(version_no, '[1-9][0-9]{0,8}')
