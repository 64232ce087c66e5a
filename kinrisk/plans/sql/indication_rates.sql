-- Rates by why housemates got their opioids.
-- uses: analysis_panel, lookback_days, classify_indication
WITH months AS (
    SELECT p.enrolid, p.first_date, overdose_case,
           CASE WHEN bool_or(indication = 'chronic') THEN 'chronic'
                WHEN bool_or(indication = 'acute') THEN 'acute'
                WHEN count(indication) > 0 THEN 'unknown' ELSE 'none' END AS indication
    FROM analysis_panel p LEFT JOIN (FROM classify_indication JOIN lookback_days USING (svcdate)) f
      ON floor(f.enrolid / 100)::BIGINT = p.efamid AND f.first_date = p.first_date
     AND f.enrolid <> p.enrolid
    GROUP BY p.enrolid, p.first_date, overdose_case
), rates AS (
    SELECT indication,
           count(*) AS n_enroll, sum(overdose_case)::BIGINT AS n_overdose,
           100000 * avg(overdose_case) AS rate
    FROM months GROUP BY ALL
)
SELECT *, rate / nullif(max(rate) FILTER (indication = 'none') OVER peers, 0) AS irr
FROM rates WINDOW peers AS ()
