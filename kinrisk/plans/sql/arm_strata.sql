-- Overdoses and person-months per study arm and stratum.
-- uses: case_counts, background_counts
SELECT 'case' AS arm, * FROM case_counts
UNION ALL
SELECT 'background', year, month, fam_size, sex, year - dobyr, dependent, prior_opioid,
       prior_opioid_fam_expose, 0, n
FROM background_counts
