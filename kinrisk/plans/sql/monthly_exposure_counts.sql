-- People and households per month, drug benefit and exposure.
-- uses: enrolled_months, exposure_panel
SELECT first_date, drug_benefit, prior_opioid, prior_opioid_fam_expose, count(*) AS n_people,
       count(DISTINCT efamid) AS n_households
FROM exposure_panel JOIN enrolled_months USING (enrolid, efamid, first_date) GROUP BY ALL
