-- Rates by exposure under four lookback lengths.
-- uses: analysis_panel, opioid_fills
WITH nearest AS (
    SELECT p.enrolid, first_date, overdose_case,
           min(first_date - svcdate) FILTER (f.enrolid = p.enrolid) AS own_days,
           min(first_date - svcdate) FILTER (f.enrolid <> p.enrolid) AS housemate_days
    FROM analysis_panel p LEFT JOIN opioid_fills f
      ON floor(f.enrolid / 100)::BIGINT = p.efamid
     AND svcdate BETWEEN first_date - 90 AND first_date
    GROUP BY ALL
), rates AS (
    SELECT lookback_days,
           CASE WHEN own_days <= lookback_days AND housemate_days <= lookback_days THEN 'both'
                WHEN own_days <= lookback_days THEN 'own'
                WHEN housemate_days <= lookback_days THEN 'household' ELSE 'none' END AS exposure,
           count(*) AS n_enroll, sum(overdose_case)::BIGINT AS n_overdose,
           100000 * avg(overdose_case) AS rate
    FROM (SELECT *, unnest([7, 30, 60, 90]) AS lookback_days FROM nearest) GROUP BY ALL
)
SELECT *, rate / nullif(max(rate) FILTER (exposure = 'none') OVER peers, 0) AS irr
FROM rates WINDOW peers AS (PARTITION BY lookback_days)
