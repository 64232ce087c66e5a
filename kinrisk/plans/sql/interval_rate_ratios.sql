-- Rates under each day's exposure, and under that of the first day of its month.
-- uses: exposure_intervals, exposure_panel, overdose_events
WITH periods AS (
    SELECT 'day' AS anchor, enrolid, start_date, end_date, own_exposed + 2 * fam_exposed AS kind
    FROM exposure_intervals
    UNION ALL
    SELECT 'month', enrolid, first_date, last_day(first_date),
           prior_opioid + 2 * prior_opioid_fam_expose
    FROM exposure_panel
), cases AS (
    SELECT anchor, kind, count(DISTINCT kind) OVER (PARTITION BY enrolid, admdate) > 1 AS moved
    FROM (SELECT DISTINCT enrolid, admdate FROM overdose_events WHERE is_first OR days_since > 365)
    JOIN periods USING (enrolid) WHERE admdate BETWEEN start_date AND end_date
), counts AS (
    SELECT anchor, ['none', 'own', 'household', 'both'][1 + kind] AS exposure, n_days,
           (SELECT count(*) FROM cases c WHERE c.anchor = p.anchor AND c.kind = p.kind)
           AS n_overdose,
           (SELECT count(*) FROM cases c WHERE c.anchor = p.anchor AND c.kind = p.kind AND moved)
           AS n_reclassified
    FROM (SELECT anchor, kind, sum(end_date - start_date + 1)::BIGINT AS n_days
          FROM periods GROUP BY ALL) p
), ratios AS (
    SELECT *, 100000 * 30.4375::DOUBLE * n_overdose / n_days AS rate,
           rate / nullif(max(rate) FILTER (exposure = 'none') OVER (PARTITION BY anchor), 0) AS irr,
           max(n_overdose) FILTER (exposure = 'none') OVER (PARTITION BY anchor) AS unexposed,
           CASE WHEN exposure <> 'none' AND irr > 0
                THEN 1.96 * sqrt(1 / n_overdose + 1 / unexposed) END AS margin
    FROM counts
)
SELECT * EXCLUDE (unexposed, margin), irr * exp(-margin) AS irr_low, irr * exp(margin) AS irr_high
FROM ratios
