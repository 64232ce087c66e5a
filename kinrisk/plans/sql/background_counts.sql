-- Monthly members outside the case cohort, per stratum.
-- uses: month_calendar, recent_fills, cohort_enrollment
WITH members AS (
    SELECT DISTINCT m.*, enrolid, floor(enrolid / 100)::BIGINT AS efamid, dobyr, sex
    FROM spells JOIN month_calendar m ON dtstart <= first_date AND dtend >= last_date
    WHERE enrolid NOT IN (SELECT enrolid FROM cohort_enrollment) AND first_date < DATE '2020-12-01'
), fills AS (
    SELECT * FROM recent_fills WHERE year = year(first_date)
), panel AS (
    SELECT year, month, first_date, last_date,
           (count(*) OVER (PARTITION BY efamid, first_date))::INT AS fam_size, dobyr, sex,
           (enrolid IN (SELECT enrolid FROM spells WHERE emprel = 3))::INT AS dependent,
           EXISTS (FROM fills f WHERE f.first_date = m.first_date
                   AND f.enrolid = m.enrolid)::INT AS prior_opioid,
           EXISTS (FROM fills f WHERE f.first_date = m.first_date AND f.efamid = m.efamid
                   AND f.enrolid <> m.enrolid)::INT AS prior_opioid_fam_expose
    FROM members m
)
SELECT *, count(*) AS n FROM panel GROUP BY ALL
