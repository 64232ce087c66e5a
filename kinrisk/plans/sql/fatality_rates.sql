-- Rates of fatal and of nonfatal overdose by exposure.
-- uses: labelled_panel, classify_fatality
WITH rates AS (
    SELECT outcome, exposure, count(*) AS n_enroll,
           count(*) FILTER (fatal = (outcome = 'fatal')) AS n_overdose,
           100000 * n_overdose / n_enroll AS rate
    FROM (SELECT exposure, fatal, unnest(['fatal', 'nonfatal']) AS outcome
          FROM labelled_panel LEFT JOIN classify_fatality USING (enrolid, overdose_date))
    GROUP BY outcome, exposure
)
SELECT *, rate / nullif(max(rate) FILTER (exposure = 'none') OVER peers, 0) AS irr
FROM rates WINDOW peers AS (PARTITION BY outcome)
