-- Codes, diagnoses and people in each node's branch.
WITH RECURSIVE branches AS (
    SELECT code, icd_version, code AS dx FROM dx_vocabulary
    UNION
    SELECT b.code, b.icd_version, child.code FROM branches b
    JOIN dx_vocabulary child ON child.parent_code = b.dx AND child.icd_version = b.icd_version
)
SELECT code, icd_version, count(DISTINCT dx) AS n_codes, count(new_enrolid) AS n_diagnoses,
       count(DISTINCT new_enrolid) AS n_people
FROM branches
LEFT JOIN (SELECT new_enrolid, dx FROM inpatient_visits
           UNION ALL SELECT new_enrolid, dx FROM outpatient_visits) USING (dx)
GROUP BY code, icd_version
