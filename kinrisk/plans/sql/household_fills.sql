-- Who filled on which day of each household-month's lookback.
-- uses: recent_fills
SELECT DISTINCT efamid, first_date, enrolid AS filler_enrolid, svcdate AS fill_date
FROM recent_fills WHERE enrolid IS NOT NULL
