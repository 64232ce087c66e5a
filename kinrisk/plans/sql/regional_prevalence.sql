-- Each region's share of person-months with a recent opioid fill.
-- uses: area_covariates, exposure_panel
SELECT *, CASE WHEN prevalence > median(prevalence) OVER () THEN 'high' ELSE 'low' END
          AS prevalence_level
FROM (SELECT region_name, count(*) AS n_months, sum(prior_opioid)::BIGINT AS n_exposed,
             n_exposed / n_months AS prevalence
      FROM exposure_panel JOIN area_covariates USING (enrolid, first_date)
      WHERE region_name IS NOT NULL GROUP BY region_name)
