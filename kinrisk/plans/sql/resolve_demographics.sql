-- One birth year, sex and dependent flag per person.
SELECT enrolid, floor(enrolid / 100)::BIGINT AS efamid, min(dobyr) AS dobyr, min(sex) AS sex,
       max(CASE WHEN emprel = 3 THEN 1 ELSE 0 END) AS dependent,
       count(DISTINCT dobyr)::INT AS n_birth_years, count(DISTINCT sex)::INT AS n_sexes,
       coalesce(bool_or(in_cohort), false) AS in_cohort
FROM spells LEFT JOIN crosswalk USING (enrolid) GROUP BY enrolid
