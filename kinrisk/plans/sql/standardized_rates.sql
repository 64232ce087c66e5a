-- Yearly rates, directly standardized for age and sex.
-- uses: labelled_panel
WITH cells AS (
    SELECT year, prior_opioid_fam_expose, age_band, sex, count(*) AS months,
           sum(overdose_case) AS cases
    FROM labelled_panel GROUP BY ALL
), weights AS (
    SELECT age_band, sex, count(*) AS weight FROM labelled_panel GROUP BY ALL
)
SELECT year, prior_opioid_fam_expose, sum(months)::BIGINT AS n_enroll,
       sum(cases)::BIGINT AS n_overdose, 100000 * n_overdose / n_enroll AS rate,
       100000 * sum(weight * cases / months) / sum(weight) AS std_rate
FROM cells c JOIN weights w ON w.age_band = c.age_band AND w.sex IS NOT DISTINCT FROM c.sex
GROUP BY year, prior_opioid_fam_expose
