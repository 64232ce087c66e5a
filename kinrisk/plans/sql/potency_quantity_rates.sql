-- Rates by potency and quantity of housemates' opioids.
-- uses: analysis_panel, lookback_days, unit_potency
WITH fills AS (
    SELECT *, floor(enrolid / 100)::BIGINT AS efamid
    FROM unit_potency JOIN lookback_days USING (svcdate) WHERE total_mme IS NOT NULL
), months AS (
    SELECT coalesce(dose_unit, 'unknown') AS dose_unit,
           CASE WHEN round(sum(total_mme) / sum(units), 6) >= 10 THEN 'high' ELSE 'low' END
           AS potency,
           CASE WHEN sum(units) < 30 THEN 'few' WHEN sum(units) >= 90 THEN 'many' ELSE 'some' END
           AS quantity, overdose_case
    FROM analysis_panel p JOIN fills f USING (efamid, first_date) WHERE f.enrolid <> p.enrolid
    GROUP BY p.enrolid, first_date, overdose_case, coalesce(dose_unit, 'unknown')
    UNION ALL
    SELECT 'none', 'none', 'none', overdose_case FROM analysis_panel
    WHERE prior_opioid_fam_expose = 0
), rates AS (
    SELECT dose_unit, potency, quantity,
           count(*) AS n_enroll, sum(overdose_case)::BIGINT AS n_overdose,
           100000 * avg(overdose_case) AS rate
    FROM months GROUP BY ALL
)
SELECT *, rate / nullif(max(rate) FILTER (potency = 'none') OVER peers, 0) AS irr
FROM rates WINDOW peers AS ()
