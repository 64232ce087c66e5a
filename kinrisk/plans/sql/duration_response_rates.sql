-- Rates by how long a housemate's prescription has run.
-- uses: analysis_panel, lookback_days, episode_fills
WITH months AS (
    SELECT p.enrolid, p.first_date, overdose_case, prior_opioid_fam_expose,
           max(svcdate - episode_start + daysupp) AS run
    FROM analysis_panel p LEFT JOIN (FROM episode_fills JOIN lookback_days USING (svcdate)) f
      ON floor(f.enrolid / 100)::BIGINT = p.efamid AND f.first_date = p.first_date
     AND f.enrolid <> p.enrolid
    GROUP BY ALL
), rates AS (
    SELECT CASE WHEN run <= 30 THEN 'acute' WHEN run <= 60 THEN 'chronic_31_60'
                WHEN run > 60 THEN 'chronic_over_60'
                WHEN prior_opioid_fam_expose = 1 THEN 'unknown' ELSE 'none' END AS duration,
           count(*) AS n_enroll, sum(overdose_case)::BIGINT AS n_overdose,
           100000 * avg(overdose_case) AS rate
    FROM months GROUP BY ALL
)
SELECT *, rate / nullif(max(rate) FILTER (duration = 'none') OVER peers, 0) AS irr
FROM rates WINDOW peers AS ()
