-- Each person's first overdose in an emergency room or hospital.
-- uses: encounters, outcome_code_set
SELECT enrolid, floor(enrolid / 100)::BIGINT AS efamid, admdate AS index_date,
       CASE inpatient WHEN 1 THEN 'inpatient' ELSE 'emergency' END AS setting
FROM encounters WHERE dx IN (SELECT code FROM outcome_code_set) AND (inpatient = 1 OR emergency)
QUALIFY row_number() OVER (PARTITION BY enrolid ORDER BY admdate, inpatient DESC) = 1
