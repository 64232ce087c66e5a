-- The earliest incident overdose of each person-month, with ties.
-- uses: overdose_events
SELECT DISTINCT enrolid, efamid, date_trunc('month', admdate)::DATE AS first_date,
       admdate AS overdose_date, inpatient
FROM overdose_events WHERE incident
QUALIFY rank() OVER (PARTITION BY enrolid, date_trunc('month', admdate) ORDER BY admdate) = 1
