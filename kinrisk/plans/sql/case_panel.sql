-- The case cohort's person-months at risk.
-- uses: month_calendar, lookback_days, cohort_enrollment, cohort_claims, overdose_events
WITH members AS (
    SELECT *, (count(*) OVER (PARTITION BY efamid, first_date))::INT AS fam_size
    FROM (SELECT DISTINCT m.*, enrolid, efamid, dobyr, sex FROM cohort_enrollment
          JOIN month_calendar m ON dtstart <= first_date AND dtend >= last_date)
    WHERE first_date < DATE '2020-12-01'
), cases AS (
    SELECT DISTINCT enrolid, date_trunc('month', admdate)::DATE AS first_date, inpatient
    FROM overdose_events WHERE incident
    QUALIFY rank() OVER (PARTITION BY enrolid, date_trunc('month', admdate) ORDER BY admdate) = 1
), panel AS (
    SELECT m.*, 1 AS overdose_case FROM members m JOIN cases USING (enrolid, first_date)
    UNION ALL
    SELECT m.*, 0 FROM members m ANTI JOIN cases USING (enrolid, first_date)
    WHERE NOT EXISTS (FROM overdose_events e WHERE e.enrolid = m.enrolid
                      AND admdate <= m.last_date AND disdate >= m.first_date - 30)
), fills AS (
    SELECT enrolid, floor(enrolid / 100)::BIGINT AS efamid, first_date
    FROM cohort_claims JOIN lookback_days USING (svcdate)
), people AS (
    SELECT enrolid, min(dobyr) AS dobyr, min(sex) AS sex FROM cohort_enrollment GROUP BY enrolid
)
SELECT year, month, first_date, last_date, enrolid, efamid, fam_size,
       EXISTS (FROM fills f WHERE f.first_date = p.first_date
               AND f.enrolid = p.enrolid)::INT AS prior_opioid,
       EXISTS (FROM fills f WHERE f.first_date = p.first_date AND f.efamid = p.efamid
               AND f.enrolid <> p.enrolid)::INT AS prior_opioid_fam_expose,
       overdose_case, people.dobyr, people.sex, year - people.dobyr AS age,
       (enrolid IN (SELECT enrolid FROM spells WHERE emprel = 3))::INT AS dependent
FROM panel p JOIN people USING (enrolid)
