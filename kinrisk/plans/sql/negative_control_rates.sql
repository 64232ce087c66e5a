-- Crude and Mantel-Haenszel ratios of a housemate's antibiotic and opioid fills.
-- uses: analysis_panel, lookback_days
WITH antibiotics AS (
    SELECT enrolid, floor(enrolid / 100)::BIGINT AS efamid, first_date
    FROM rx_claims JOIN lookback_days USING (svcdate)
    WHERE ndcnum IN (SELECT ndcnum FROM drug_dictionary WHERE thercls = 'antibiotic')
), months AS (
    SELECT *, 'opioid' AS drug_class, prior_opioid_fam_expose AS exposed FROM analysis_panel
    UNION ALL
    SELECT *, 'antibiotic', EXISTS (FROM antibiotics f WHERE f.first_date = p.first_date
                                    AND f.efamid = p.efamid AND f.enrolid <> p.enrolid)::INT
    FROM analysis_panel p
), strata AS (
    SELECT drug_class, sum(overdose_case * exposed) AS a, sum(exposed) AS s,
           sum(overdose_case) - a AS b, count(*) - s AS t
    FROM months GROUP BY drug_class, year, sex, age, prior_opioid
)
SELECT * EXCLUDE (factor) FROM (
    SELECT drug_class,
           coalesce(sum(s), 0)::BIGINT AS months_exposed,
           coalesce(sum(a), 0)::BIGINT AS cases_exposed,
           coalesce(sum(t), 0)::BIGINT AS months_unexposed,
           coalesce(sum(b), 0)::BIGINT AS cases_unexposed,
           sum(a) / nullif(sum(s), 0) / nullif(sum(b) / nullif(sum(t), 0), 0) AS crude_irr,
           exp(1.96 * sqrt(1 / nullif(sum(a), 0) + 1 / nullif(sum(b), 0))) AS factor,
           crude_irr / factor AS crude_low, crude_irr * factor AS crude_high,
           sum(a * t / (s + t)) / nullif(sum(b * s / (s + t)), 0) AS adjusted_irr
    FROM (VALUES ('opioid'), ('antibiotic')) AS classes(drug_class)
    LEFT JOIN strata USING (drug_class)
    GROUP BY drug_class
)
