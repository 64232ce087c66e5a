-- Per year and arm, the person-months of households that the roster splits between the arms.
-- uses: exposure_panel, recent_fills, cohort_enrollment
WITH months AS (
    SELECT *, enrolid IN (SELECT enrolid FROM cohort_enrollment) AS is_case FROM exposure_panel
), fills AS (
    SELECT *, enrolid IN (SELECT enrolid FROM cohort_enrollment) AS is_case FROM recent_fills
), compared AS (
    SELECT *, count(*) OVER (PARTITION BY efamid, first_date, is_case) AS in_arm,
           EXISTS (FROM fills f WHERE f.first_date = m.first_date AND f.efamid = m.efamid
                   AND f.enrolid <> m.enrolid AND f.is_case = m.is_case) AS exposed_in_arm
    FROM months m
)
SELECT year, CASE WHEN is_case THEN 'case' ELSE 'background' END AS arm,
       count(*) AS n_person_months, count(*) FILTER (in_arm < fam_size) AS n_split,
       count(DISTINCT efamid) FILTER (in_arm < fam_size) AS n_split_households,
       count(*) FILTER (in_arm < fam_size AND in_arm = 1) AS n_seen_alone,
       count(*) FILTER (prior_opioid_fam_expose = 1) AS n_exposed,
       count(*) FILTER (prior_opioid_fam_expose = 1 AND NOT exposed_in_arm) AS n_exposed_across
FROM compared GROUP BY ALL
