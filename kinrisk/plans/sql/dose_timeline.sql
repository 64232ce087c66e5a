-- Runs of days with the same active fills, from a list of every supplied day.
-- uses: daily_dose
WITH fills AS (
    SELECT *, row_number() OVER () AS fill FROM daily_dose
    WHERE enrolid IS NOT NULL AND svcdate IS NOT NULL AND mme_per_day IS NOT NULL
), days AS (
    SELECT enrolid, day, list(fill ORDER BY fill) AS active, sum(mme_per_day) AS mme,
           day - (row_number() OVER (PARTITION BY active ORDER BY day))::INT AS run
    FROM (SELECT *, svcdate + unnest(range(daysupp))::INT AS day FROM fills)
    GROUP BY enrolid, day
)
SELECT enrolid, min(day) AS start_date, max(day) AS end_date, len(active) AS n_active,
       max(mme) AS mme_per_day
FROM days GROUP BY enrolid, active, run
