-- Own and housemates' doses before each enrolled month.
-- uses: enrolled_months, lookback_days, unit_potency
WITH fills AS (
    SELECT * FROM unit_potency JOIN lookback_days USING (svcdate) WHERE total_mme IS NOT NULL
)
SELECT m.enrolid, m.first_date,
       coalesce(sum(total_mme) FILTER (f.enrolid = m.enrolid), 0) AS own_mme,
       coalesce(sum(units) FILTER (f.enrolid = m.enrolid), 0) AS own_units,
       coalesce(sum(total_mme) FILTER (f.enrolid <> m.enrolid), 0) AS fam_mme,
       coalesce(sum(units) FILTER (f.enrolid <> m.enrolid), 0) AS fam_units
FROM enrolled_months m
LEFT JOIN fills f ON floor(f.enrolid / 100)::BIGINT = m.efamid AND f.first_date = m.first_date
GROUP BY ALL
