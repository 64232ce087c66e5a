-- Yearly event counts under five washout lengths.
-- uses: overdose_events
SELECT washout_days, year(admdate)::INT AS year, count(*) AS n_events,
       count(*) FILTER (days_since > washout_days OR days_since = 0) AS n_incident,
       count(*) FILTER (days_since > washout_days OR is_first) AS n_new,
       count(DISTINCT enrolid) FILTER (days_since > washout_days OR is_first) AS n_people
FROM (SELECT *, unnest([30, 90, 180, 365, 730]) AS washout_days FROM overdose_events)
GROUP BY ALL
