-- Exposure before each incident overdose and before the start of its month.
-- uses: overdose_events, opioid_fills
WITH pairs AS (
    SELECT e.enrolid, admdate AS overdose_date, f.enrolid = e.enrolid AS own,
           (admdate - svcdate)::INT AS days, days BETWEEN 0 AND 30 AS before_event,
           date_trunc('month', admdate)::DATE - svcdate BETWEEN 0 AND 30 AS before_month
    FROM overdose_events e LEFT JOIN opioid_fills f ON floor(f.enrolid / 100)::BIGINT = e.efamid
    WHERE incident
)
SELECT enrolid, overdose_date,
       (count(*) FILTER (own AND before_event) > 0)::INT AS own_at_event,
       (count(*) FILTER (NOT own AND before_event) > 0)::INT AS fam_at_event,
       min(days) FILTER (NOT own AND before_event) AS days_since_fam_fill,
       (count(*) FILTER (own AND before_month) > 0)::INT AS prior_opioid,
       (count(*) FILTER (NOT own AND before_month) > 0)::INT AS prior_opioid_fam_expose
FROM pairs GROUP BY ALL
