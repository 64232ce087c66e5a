-- The analysis panel with exposure group and age band.
-- uses: analysis_panel
SELECT *,
       CASE WHEN prior_opioid = 1 AND prior_opioid_fam_expose = 1 THEN 'both'
            WHEN prior_opioid = 1 THEN 'own'
            WHEN prior_opioid_fam_expose = 1 THEN 'household' ELSE 'none' END AS exposure,
       CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 12 THEN 'under_12'
            WHEN age <= 17 THEN '12_17' WHEN age <= 25 THEN '18_25' WHEN age <= 44 THEN '26_44'
            WHEN age <= 64 THEN '45_64' ELSE '65_plus' END AS age_band
FROM analysis_panel
