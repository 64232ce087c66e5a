-- Enrollees, claims and diagnoses in every month of the calendar.
-- uses: month_calendar, enrolled_months
SELECT *,
       (SELECT count(*) FROM enrolled_months e WHERE e.first_date = m.first_date) AS n_enrolled,
       (SELECT count(*) FROM rx_claims WHERE last_day(svcdate) = last_date) AS n_claims,
       (SELECT count(*) FROM inpatient_visits WHERE last_day(admdate) = last_date) AS n_inpatient,
       (SELECT count(*) FROM outpatient_visits WHERE last_day(svcdate) = last_date) AS n_outpatient
FROM month_calendar m
