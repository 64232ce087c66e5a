-- Exposure before the index overdose against that three months earlier.
-- uses: index_events, opioid_fills
WITH cases AS (
    SELECT enrolid, efamid, index_date
    FROM (SELECT *, unnest(range(121))::INT AS days FROM index_events) JOIN spells USING (enrolid)
    WHERE index_date - days BETWEEN dtstart AND dtend
    GROUP BY ALL HAVING count(DISTINCT days) = 121
), periods AS (
    SELECT scope, c.enrolid, count(*) FILTER (index_date - svcdate BETWEEN 0 AND 30) > 0 AS hazard,
           count(*) FILTER (index_date - svcdate BETWEEN 90 AND 120) > 0 AS control
    FROM (SELECT *, unnest(['own', 'household']) AS scope FROM cases) c
    LEFT JOIN opioid_fills f
      ON floor(f.enrolid / 100)::BIGINT = c.efamid AND (f.enrolid = c.enrolid) = (scope = 'own')
    GROUP BY ALL
)
SELECT scope, count(*) FILTER (hazard AND control) AS n_both,
       count(*) FILTER (hazard AND NOT control) AS n_hazard_only,
       count(*) FILTER (control AND NOT hazard) AS n_control_only,
       count(*) FILTER (NOT hazard AND NOT control) AS n_neither,
       n_hazard_only / nullif(n_control_only, 0) AS odds_ratio
FROM (VALUES ('own'), ('household')) AS scopes(scope) LEFT JOIN periods USING (scope)
GROUP BY scope
