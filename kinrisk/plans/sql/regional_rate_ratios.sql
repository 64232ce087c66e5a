-- The household exposure ratio per region and per prevalence level.
-- uses: analysis_panel, area_covariates, regional_prevalence
WITH counts AS (
    SELECT prevalence_level, region_name,
           count(*) FILTER (prior_opioid_fam_expose = 1) AS months_exposed,
           count(*) FILTER (prior_opioid_fam_expose = 1 AND overdose_case = 1) AS cases_exposed,
           count(*) FILTER (prior_opioid_fam_expose = 0) AS months_unexposed,
           count(*) FILTER (prior_opioid_fam_expose = 0 AND overdose_case = 1) AS cases_unexposed
    FROM analysis_panel JOIN area_covariates USING (enrolid, first_date)
    JOIN regional_prevalence USING (region_name)
    GROUP BY prevalence_level, ROLLUP (region_name)
)
SELECT *, CASE WHEN months_exposed > 0 AND cases_unexposed > 0
               THEN cases_exposed / months_exposed / (cases_unexposed / months_unexposed) END AS irr
FROM counts
