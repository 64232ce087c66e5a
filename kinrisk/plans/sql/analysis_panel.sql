-- The months at risk in households of two or more.
-- uses: exposure_panel, overdose_events
WITH cases AS (
    SELECT enrolid, date_trunc('month', admdate)::DATE AS first_date, min(admdate) AS overdose_date
    FROM overdose_events WHERE is_first OR days_since > 365 GROUP BY ALL
)
SELECT p.*, (overdose_date IS NOT NULL)::INT AS overdose_case, overdose_date
FROM exposure_panel p LEFT JOIN cases USING (enrolid, first_date)
WHERE fam_size >= 2
  AND (overdose_date IS NOT NULL
       OR NOT EXISTS (FROM overdose_events e WHERE e.enrolid = p.enrolid
                      AND admdate <= last_day(p.first_date) AND disdate >= p.first_date - 30))
