-- Stretches of continuous coverage: from a start that continues no period to the next such end.
WITH periods AS (
    SELECT enrolid, dtstart, dtend,
           unnest(CASE WHEN rx = 1 THEN ['medical', 'drug'] ELSE ['medical'] END) AS benefit
    FROM spells WHERE dtstart <= dtend
), starts AS (
    SELECT enrolid, benefit, dtstart FROM periods p
    WHERE NOT EXISTS (FROM periods o WHERE o.enrolid = p.enrolid AND o.benefit = p.benefit
                      AND p.dtstart - 1 BETWEEN o.dtstart AND o.dtend)
), ends AS (
    SELECT enrolid, benefit, dtend FROM periods p
    WHERE NOT EXISTS (FROM periods o WHERE o.enrolid = p.enrolid AND o.benefit = p.benefit
                      AND p.dtend + 1 BETWEEN o.dtstart AND o.dtend)
)
SELECT enrolid, benefit, dtstart, min(dtend) AS dtend, (min(dtend) - dtstart + 1)::INT AS n_days
FROM starts JOIN ends USING (enrolid, benefit) WHERE dtend >= dtstart
GROUP BY enrolid, benefit, dtstart
