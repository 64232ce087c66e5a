-- Each person and month that a single plan period covers wholly.
-- uses: month_calendar
SELECT enrolid, floor(enrolid / 100)::BIGINT AS efamid, year, first_date, last_date,
       max(CASE WHEN rx = 1 THEN 1 ELSE 0 END) AS drug_benefit, min(msa) AS msa
FROM spells JOIN month_calendar ON dtstart <= first_date AND dtend >= last_date
GROUP BY ALL
