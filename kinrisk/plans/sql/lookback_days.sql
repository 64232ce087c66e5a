-- Each month with the days 0 to 30 before its start.
-- uses: month_calendar
SELECT first_date, first_date - days::INT AS svcdate
FROM (SELECT first_date, unnest(range(31)) AS days FROM month_calendar)
