-- Rates by the supply that a housemate had left at a refill.
-- uses: analysis_panel, oversupply
WITH months AS (
    SELECT p.enrolid, first_date, overdose_case, prior_opioid_fam_expose, max(leftover) AS days_left
    FROM analysis_panel p LEFT JOIN oversupply f
      ON floor(f.enrolid / 100)::BIGINT = p.efamid AND f.enrolid <> p.enrolid AND leftover > 0
     AND next_svcdate BETWEEN first_date - 30 AND first_date
    GROUP BY ALL
), rates AS (
    SELECT CASE WHEN days_left <= 7 THEN 'leftover_1_7' WHEN days_left > 7 THEN 'leftover_over_7'
                WHEN prior_opioid_fam_expose = 1 THEN 'no_leftover' ELSE 'none' END AS supply_state,
           count(*) AS n_enroll, sum(overdose_case)::BIGINT AS n_overdose,
           100000 * avg(overdose_case) AS rate
    FROM months GROUP BY ALL
)
SELECT *, rate / nullif(max(rate) FILTER (supply_state = 'none') OVER peers, 0) AS irr
FROM rates WINDOW peers AS ()
