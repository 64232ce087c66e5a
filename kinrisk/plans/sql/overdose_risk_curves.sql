-- The Kaplan-Meier risk of a first overdose since a household's first opioid fill, by role.
-- uses: opioid_fills, continuous_enrollment, overdose_events
WITH starts AS (
    SELECT floor(enrolid / 100)::BIGINT AS efamid, min(svcdate) AS start
    FROM opioid_fills GROUP BY ALL HAVING start < DATE '2021-01-01'
), members AS (
    SELECT start, dtend,
           (SELECT min(admdate) FROM overdose_events e WHERE e.enrolid = c.enrolid) AS overdose,
           EXISTS (FROM opioid_fills f WHERE f.enrolid = c.enrolid AND svcdate = start) AS fills
    FROM continuous_enrollment c JOIN starts ON efamid = floor(enrolid / 100)::BIGINT
    WHERE benefit = 'medical' AND dtstart <= start - 365 AND dtend >= start
), followed AS (
    SELECT *, least(overdose, dtend, DATE '2020-12-31') AS ending
    FROM members WHERE overdose IS NULL OR overdose > start
), days AS (
    SELECT CASE WHEN fills THEN 'filler' ELSE 'housemate' END AS role, (ending - start)::INT AS day,
           count(*) FILTER (ending = overdose) AS n_overdose, count(*) - n_overdose AS n_censored
    FROM followed GROUP BY 1, 2
), at_risk AS (
    SELECT *, (sum(n_overdose + n_censored) OVER (PARTITION BY role ORDER BY day DESC))::BIGINT
              AS n_at_risk
    FROM days
)
SELECT role, day, n_at_risk, n_overdose, n_censored,
       1 - product(1 - n_overdose / n_at_risk) OVER (PARTITION BY role ORDER BY day) AS cum_risk
FROM at_risk
