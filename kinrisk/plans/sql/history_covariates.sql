-- The risk factors diagnosed in the year before each enrolled month.
-- uses: enrolled_months, encounters
WITH diagnoses AS (
    SELECT enrolid, admdate, condition_group FROM encounters JOIN dx_vocabulary ON dx = code
    WHERE condition_group IS NOT NULL
), flags AS (
    SELECT m.enrolid, first_date,
           (count(*) FILTER (condition_group = 'hiv') > 0)::INT AS hiv,
           (count(*) FILTER (condition_group = 'liver') > 0)::INT AS liver,
           (count(*) FILTER (condition_group = 'kidney') > 0)::INT AS kidney,
           (count(*) FILTER (condition_group = 'lung') > 0)::INT AS lung,
           (count(*) FILTER (condition_group = 'diabetes') > 0)::INT AS diabetes,
           (count(*) FILTER (condition_group = 'heart') > 0)::INT AS heart,
           (count(*) FILTER (condition_group = 'cancer') > 0)::INT AS cancer,
           (count(*) FILTER (condition_group = 'depression') > 0)::INT AS depression,
           (count(*) FILTER (condition_group = 'anxiety') > 0)::INT AS anxiety,
           (count(*) FILTER (condition_group = 'mood') > 0)::INT AS mood,
           (count(*) FILTER (condition_group = 'tobacco') > 0)::INT AS tobacco,
           (count(*) FILTER (condition_group = 'drug_use') > 0)::INT AS drug_use,
           (count(*) FILTER (condition_group = 'alcohol') > 0)::INT AS alcohol,
           (count(*) FILTER (condition_group = 'pain') > 0)::INT AS pain
    FROM enrolled_months m LEFT JOIN diagnoses d
      ON d.enrolid = m.enrolid AND admdate BETWEEN first_date - 365 AND first_date - 1
    GROUP BY ALL
)
SELECT *, 6 * hiv + 2 * (kidney + cancer) + liver + lung + diabetes + heart AS comorbidity_index
FROM flags
