-- Every enrolled person-month with demographics and exposure.
-- uses: enrolled_months, recent_fills, resolve_demographics
SELECT enrolid, first_date, year, efamid,
       (count(*) OVER (PARTITION BY efamid, first_date))::INT AS fam_size,
       year - dobyr AS age, sex, dependent,
       EXISTS (FROM recent_fills f WHERE f.first_date = m.first_date
               AND f.enrolid = m.enrolid)::INT AS prior_opioid,
       EXISTS (FROM recent_fills f WHERE f.first_date = m.first_date AND f.efamid = m.efamid
               AND f.enrolid <> m.enrolid)::INT AS prior_opioid_fam_expose
FROM enrolled_months m JOIN resolve_demographics USING (enrolid, efamid)
