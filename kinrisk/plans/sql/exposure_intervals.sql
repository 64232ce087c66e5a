-- Runs of covered days with equal exposure, from a list of every single day.
-- uses: opioid_fills, overdose_events
WITH covered AS (
    SELECT DISTINCT enrolid, dtstart + unnest(range(dtend - dtstart + 1))::INT AS day FROM spells
), exposed AS (
    SELECT DISTINCT enrolid, svcdate + unnest(range(31))::INT AS day FROM opioid_fills
), days AS (
    SELECT enrolid, day,
           EXISTS (FROM exposed e WHERE e.day = c.day AND e.enrolid = c.enrolid)::INT AS own_exposed,
           EXISTS (FROM exposed e WHERE e.day = c.day AND e.enrolid <> c.enrolid
                   AND floor(e.enrolid / 100) = floor(c.enrolid / 100))::INT AS fam_exposed,
           EXISTS (FROM overdose_events o WHERE o.admdate = c.day AND o.enrolid = c.enrolid
                   AND (is_first OR days_since > 365))::INT AS overdose
    FROM covered c WHERE year(day) BETWEEN 2001 AND 2020
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY enrolid, own_exposed, fam_exposed
                                        ORDER BY day))::INT AS run
    FROM days
)
SELECT enrolid, min(day) AS start_date, max(day) AS end_date, own_exposed, fam_exposed,
       count(*)::INT AS n_days, sum(overdose)::INT AS n_overdose
FROM runs GROUP BY enrolid, own_exposed, fam_exposed, run
