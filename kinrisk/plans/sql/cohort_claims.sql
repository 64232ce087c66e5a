-- The opioid fills of the case cohort.
-- uses: opioid_fills, cohort_enrollment
SELECT year, month, enrolid, ndcnum, svcdate, daysupp, qty, metqty, refill, pddate
FROM opioid_fills WHERE enrolid IN (SELECT enrolid FROM cohort_enrollment)
