-- Rates by exposure within each age band.
-- uses: labelled_panel
WITH rates AS (
    SELECT age_band, exposure,
           count(*) AS n_enroll, sum(overdose_case)::BIGINT AS n_overdose,
           100000 * avg(overdose_case) AS rate
    FROM labelled_panel GROUP BY ALL
)
SELECT *, rate / nullif(max(rate) FILTER (exposure = 'none') OVER band, 0) AS irr,
       rate - max(rate) FILTER (exposure = 'none') OVER band AS rate_difference
FROM rates WINDOW band AS (PARTITION BY age_band)
