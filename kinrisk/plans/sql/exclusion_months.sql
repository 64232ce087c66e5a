-- The person-months that overlap an overdose stay or the 30 days after it.
-- uses: overdose_events, month_calendar
SELECT DISTINCT enrolid, first_date
FROM overdose_events JOIN month_calendar ON admdate <= last_date AND disdate >= first_date - 30
