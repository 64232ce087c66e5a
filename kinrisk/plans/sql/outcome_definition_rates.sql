-- Rates by exposure for each outcome definition.
-- uses: exposure_panel, outcomes_by_definition
WITH months AS (
    SELECT definition,
           ['none', 'own', 'household', 'both'][1 + prior_opioid + 2 * prior_opioid_fam_expose]
           AS exposure,
           EXISTS (FROM outcomes_by_definition e
                   WHERE e.definition = p.definition AND e.enrolid = p.enrolid
                   AND (is_first OR days_since > 365)
                   AND last_day(admdate) = last_day(first_date)) AS is_case,
           EXISTS (FROM outcomes_by_definition e
                   WHERE e.definition = p.definition AND e.enrolid = p.enrolid
                   AND admdate <= last_day(first_date)
                   AND disdate >= first_date - 30) AS is_excluded
    FROM (SELECT *, unnest(['overdose', 'pharmaceutical', 'dependence']) AS definition
          FROM exposure_panel WHERE fam_size >= 2) p
), rates AS (
    SELECT definition, exposure, count(*) AS n_enroll, count(*) FILTER (is_case) AS n_cases,
           100000 * n_cases / n_enroll AS rate
    FROM months WHERE is_case OR NOT is_excluded GROUP BY definition, exposure
)
SELECT *, rate / nullif(max(rate) FILTER (exposure = 'none') OVER peers, 0) AS irr
FROM rates WINDOW peers AS (PARTITION BY definition)
