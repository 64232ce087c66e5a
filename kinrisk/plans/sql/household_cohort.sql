-- The members of households of two or more with an overdose.
-- uses: resolve_demographics, overdose_events
SELECT enrolid, efamid, (count(*) OVER (PARTITION BY efamid))::INT AS household_size,
       enrolid IN (SELECT enrolid FROM overdose_events) AS is_index, household_index_date
FROM resolve_demographics
JOIN (SELECT efamid, min(admdate) AS household_index_date FROM overdose_events GROUP BY efamid)
USING (efamid)
QUALIFY household_size >= 2
