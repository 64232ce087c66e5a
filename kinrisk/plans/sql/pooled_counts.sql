-- Overdoses and person-months of both arms together, per stratum.
-- uses: arm_strata
SELECT year, month, fam_size, sex, age, dependent, prior_opioid, prior_opioid_fam_expose,
       sum(n_overdose)::BIGINT AS n_overdose, sum(n_enroll)::BIGINT AS n_enroll
FROM arm_strata GROUP BY ALL
