-- The enrollee rows with typed demographics and their first problem.
WITH typed AS (
    SELECT new_enrolid, year, source, coalesce(trim(sex, ' '), '') AS raw_sex,
           coalesce(trim(dobyr, ' '), '') AS raw_dobyr,
           CASE WHEN regexp_full_match(raw_sex, '[0-9]{1,4}') THEN raw_sex::INT END AS sex,
           CASE WHEN regexp_full_match(raw_dobyr, '[0-9]{1,4}') THEN raw_dobyr::INT END AS dobyr
    FROM enrollees
)
SELECT new_enrolid, year, source, sex, dobyr,
       CASE WHEN raw_sex = '' OR raw_dobyr = '' THEN 'missing'
            WHEN sex IS NULL OR dobyr IS NULL THEN 'unreadable'
            WHEN sex NOT IN (1, 2) OR dobyr > year THEN 'out_of_range' END AS problem
FROM typed
