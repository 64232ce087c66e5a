-- The case cohort's overdoses and person-months, per stratum.
-- uses: case_panel
SELECT year, month, fam_size, sex, age, dependent, prior_opioid, prior_opioid_fam_expose,
       sum(overdose_case)::BIGINT AS n_overdose, count(*) AS n_enroll
FROM case_panel GROUP BY ALL
