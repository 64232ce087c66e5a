-- What becomes of the months with an incident overdose.
-- uses: monthly_cases, cohort_enrollment, case_panel
SELECT year(first_date)::INT AS year,
       CASE WHEN EXISTS (FROM case_panel p WHERE p.enrolid = c.enrolid
                         AND p.first_date = c.first_date AND overdose_case = 1) THEN 'counted'
            WHEN first_date NOT BETWEEN DATE '2001-01-01' AND DATE '2020-11-01'
            THEN 'outside_calendar'
            WHEN enrolid NOT IN (SELECT enrolid FROM crosswalk WHERE in_cohort) THEN 'not_on_roster'
            WHEN enrolid NOT IN (SELECT enrolid FROM cohort_enrollment) THEN 'no_cohort_spell'
            ELSE 'month_not_covered' END AS fate,
       count(*) AS n_case_months
FROM (SELECT DISTINCT enrolid, first_date FROM monthly_cases) c
GROUP BY 1, 2
