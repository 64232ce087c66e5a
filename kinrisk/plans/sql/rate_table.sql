-- Rates and rate ratios of the pooled arms by exposure.
-- uses: pooled_counts
WITH counts AS (
    SELECT ['none', 'own', 'household', 'both'][1 + prior_opioid + 2 * prior_opioid_fam_expose]
           AS exposure, sum(n_enroll)::BIGINT AS n_enroll, sum(n_overdose)::BIGINT AS n_overdose
    FROM pooled_counts GROUP BY ALL
), ratios AS (
    SELECT *, 100000 * n_overdose / n_enroll AS rate,
           rate / nullif(max(rate) FILTER (exposure = 'none') OVER (), 0) AS irr,
           max(n_overdose) FILTER (exposure = 'none') OVER () AS unexposed,
           CASE WHEN exposure <> 'none' AND irr > 0
                THEN 1.96 * sqrt(1 / n_overdose + 1 / unexposed) END AS margin
    FROM counts
)
SELECT * EXCLUDE (unexposed, margin), irr * exp(-margin) AS irr_low, irr * exp(margin) AS irr_high
FROM ratios
