-- Both arms' strata without the five counting rules that bias them.
-- uses: month_calendar, recent_fills, cohort_enrollment, overdose_events
WITH periods AS (
    SELECT 'case' AS arm, enrolid, dtstart, dtend, dobyr, sex FROM cohort_enrollment
    UNION ALL
    SELECT 'background', enrolid, dtstart, dtend, dobyr, sex FROM spells
    WHERE enrolid NOT IN (SELECT enrolid FROM cohort_enrollment)
), people AS (
    SELECT enrolid, min(dobyr) AS dobyr, min(sex) AS sex FROM periods GROUP BY enrolid
), members AS (
    SELECT DISTINCT arm, m.*, enrolid, floor(enrolid / 100)::BIGINT AS efamid
    FROM periods JOIN month_calendar m ON dtstart <= first_date AND dtend >= last_date
), fills AS (
    SELECT 'background' AS arm, * FROM recent_fills
    UNION ALL
    SELECT 'case', * FROM recent_fills WHERE enrolid IN (SELECT enrolid FROM cohort_enrollment)
), panel AS (
    SELECT arm, year, month,
           (count(*) OVER (PARTITION BY arm, efamid, first_date))::INT AS fam_size,
           sex, year - dobyr AS age,
           (enrolid IN (SELECT enrolid FROM spells WHERE emprel = 3))::INT AS dependent,
           EXISTS (FROM fills f WHERE f.arm = m.arm AND f.first_date = m.first_date
                   AND f.enrolid = m.enrolid)::INT AS prior_opioid,
           EXISTS (FROM fills f WHERE f.arm = m.arm AND f.first_date = m.first_date
                   AND f.efamid = m.efamid
                   AND f.enrolid <> m.enrolid)::INT AS prior_opioid_fam_expose,
           arm = 'case' AND EXISTS (FROM overdose_events e WHERE e.enrolid = m.enrolid
                                    AND (is_first OR days_since > 365)
                                    AND last_day(admdate) = m.last_date) AS is_case,
           arm = 'case' AND EXISTS (FROM overdose_events e WHERE e.enrolid = m.enrolid
                                    AND admdate <= m.last_date
                                    AND disdate >= m.first_date - 30) AS is_excluded
    FROM members m JOIN people USING (enrolid)
)
SELECT * EXCLUDE (is_case, is_excluded), count(*) FILTER (is_case) AS n_overdose,
       count(*) AS n_enroll
FROM panel WHERE is_case OR NOT is_excluded GROUP BY ALL
