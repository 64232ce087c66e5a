-- The crude and the Mantel-Haenszel ratio of household exposure.
-- uses: analysis_panel
WITH strata AS (
    SELECT sum(overdose_case * prior_opioid_fam_expose) AS a, sum(prior_opioid_fam_expose) AS s,
           sum(overdose_case) - a AS b, count(*) - s AS t
    FROM analysis_panel GROUP BY year, sex, age, prior_opioid
)
SELECT count(*) FILTER (s > 0 AND t > 0) AS n_strata, coalesce(sum(a + b), 0)::BIGINT AS n_overdose,
       sum(a) / nullif(sum(s), 0) / nullif(sum(b) / nullif(sum(t), 0), 0) AS crude_irr,
       sum(a * t / (s + t)) / nullif(sum(b * s / (s + t)), 0) AS adjusted_irr
FROM strata
