-- What remains after each rule of the study population.
-- uses: enrolled_months
WITH months AS (
    SELECT enrolid, efamid,
           CASE WHEN year > 2017 THEN 1
                WHEN count(*) OVER (PARTITION BY efamid, first_date) < 2 THEN 2
                WHEN drug_benefit = 0 THEN 3 ELSE 4 END AS last_step
    FROM enrolled_months
)
SELECT step, criterion, count(DISTINCT enrolid) AS n_people, count(DISTINCT efamid) AS n_households,
       count(enrolid) AS n_person_months
FROM (VALUES (1, 'enrolled'), (2, 'study_years'), (3, 'two_members'), (4, 'drug_benefit'))
     AS steps(step, criterion)
LEFT JOIN months ON step <= last_step
GROUP BY ALL
