-- The events of three outcome definitions, with gaps and washout.
-- uses: encounters, outcome_code_set
WITH codes AS (
    SELECT 'overdose' AS definition, code FROM outcome_code_set
    UNION SELECT 'pharmaceutical', unnest(['9650', '96500', '96502', '96509', 'E8501', 'E8502'])
    UNION SELECT 'pharmaceutical', code FROM dx_vocabulary
          WHERE icd_version = 10 AND regexp_matches(code, '^T40[0234]X[1-4]')
    UNION SELECT 'dependence', code FROM dx_vocabulary WHERE condition_group = 'dependence'
), gaps AS (
    SELECT *, coalesce(admdate - lag(disdate) OVER history, 0)::INT AS days_since,
           row_number() OVER history = 1 AS is_first
    FROM (SELECT DISTINCT definition, enrolid, admdate, disdate, inpatient
          FROM encounters JOIN codes ON dx = code)
    WINDOW history AS (PARTITION BY definition, enrolid
                       ORDER BY admdate, inpatient DESC, disdate NULLS LAST)
)
SELECT *, days_since > 365 OR days_since = 0 AS incident FROM gaps
