-- Every enrolled person-month with its household's size.
-- uses: enrolled_months
SELECT enrolid, first_date, efamid,
       (count(*) OVER (PARTITION BY efamid, first_date))::INT AS fam_size, drug_benefit
FROM enrolled_months
