-- The latest relevant diagnosis before each day with an opioid fill.
-- uses: opioid_fills, encounters
WITH days AS (
    SELECT DISTINCT enrolid, svcdate FROM opioid_fills
    WHERE enrolid IS NOT NULL AND svcdate IS NOT NULL
), diagnoses AS (
    SELECT enrolid, admdate, condition_group FROM encounters JOIN dx_vocabulary ON dx = code
    WHERE condition_group IN ('cancer', 'kidney_stone', 'surgery')
)
SELECT f.enrolid, svcdate, admdate AS diagnosis_date, condition_group,
       CASE WHEN condition_group IS NULL THEN 'unknown'
            WHEN condition_group = 'cancer' THEN 'chronic' ELSE 'acute' END AS indication
FROM days f
LEFT JOIN diagnoses d ON d.enrolid = f.enrolid AND admdate BETWEEN svcdate - 30 AND svcdate
QUALIFY row_number() OVER (PARTITION BY f.enrolid, svcdate
                           ORDER BY admdate DESC, condition_group) = 1
