-- Rates by exposure if only emergency and inpatient overdoses are events.
-- uses: encounters, outcome_code_set, exposure_panel
WITH events AS (
    SELECT *, row_number() OVER history = 1 OR admdate - lag(disdate) OVER history > 365 AS is_new
    FROM (SELECT DISTINCT enrolid, admdate, disdate, inpatient FROM encounters
          WHERE dx IN (SELECT code FROM outcome_code_set) AND (inpatient = 1 OR emergency))
    WINDOW history AS (PARTITION BY enrolid ORDER BY admdate, inpatient DESC, disdate NULLS LAST)
), cases AS (
    SELECT enrolid, date_trunc('month', admdate)::DATE AS first_date, min(admdate) AS overdose_date
    FROM events WHERE is_new GROUP BY ALL
), months AS (
    SELECT ['none', 'own', 'household', 'both'][1 + prior_opioid + 2 * prior_opioid_fam_expose]
               AS exposure,
           overdose_date,
           EXISTS (FROM events e WHERE e.enrolid = p.enrolid AND admdate = overdose_date
                   AND inpatient = 1) AS admitted
    FROM exposure_panel p LEFT JOIN cases USING (enrolid, first_date)
    WHERE fam_size >= 2
      AND (overdose_date IS NOT NULL
           OR NOT EXISTS (FROM events e WHERE e.enrolid = p.enrolid
                          AND admdate <= last_day(p.first_date) AND disdate >= p.first_date - 30))
), rates AS (
    SELECT exposure, count(*) AS n_enroll, count(overdose_date) AS n_overdose,
           count(*) FILTER (admitted) AS n_inpatient, n_overdose - n_inpatient AS n_emergency,
           100000 * n_overdose / n_enroll AS rate
    FROM months GROUP BY exposure
)
SELECT *, rate / nullif(max(rate) FILTER (exposure = 'none') OVER (), 0) AS irr FROM rates
