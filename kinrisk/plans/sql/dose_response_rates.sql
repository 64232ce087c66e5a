-- Rates by own and household dose band.
-- uses: analysis_panel, household_dose
WITH rates AS (
    SELECT CASE WHEN own = 0 THEN 0 WHEN own < 120 THEN 1 WHEN own < 225 THEN 2 ELSE 3 END
           AS own_band,
           CASE WHEN fam = 0 THEN 0 WHEN fam < 200 THEN 1 WHEN fam < 600 THEN 2 ELSE 3 END
           AS fam_band,
           count(*) AS n_enroll, sum(overdose_case)::BIGINT AS n_overdose,
           100000 * avg(overdose_case) AS rate
    FROM (SELECT overdose_case, round(own_mme, 6) AS own, round(fam_mme, 6) AS fam
          FROM analysis_panel JOIN household_dose USING (enrolid, first_date))
    GROUP BY ALL
)
SELECT *, rate / nullif(max(rate) FILTER (own_band = 0 AND fam_band = 0) OVER peers, 0) AS irr
FROM rates WINDOW peers AS ()
