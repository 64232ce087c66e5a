-- Per year and in all, the damaged drug codes and the opioid claims that they hide.
WITH parts AS (
    SELECT ndcnum, trim(ndcnum, ' ') AS code, string_split(code, '-') AS part
    FROM (SELECT ndcnum FROM rx_claims UNION SELECT ndcnum FROM opioid_code_lists)
), codes AS (
    SELECT ndcnum,
           CASE WHEN regexp_full_match(code, '[0-9]{1,11}') THEN lpad(code, 11, '0')
                WHEN regexp_full_match(code, '[0-9]{1,5}-[0-9]{1,4}-[0-9]{1,2}')
                THEN lpad(part[1], 5, '0') || lpad(part[2], 4, '0') || lpad(part[3], 2, '0')
           END AS repaired
    FROM parts
), listed AS (
    FROM codes WHERE ndcnum IN (SELECT ndcnum FROM opioid_code_lists)
), claims AS (
    SELECT *, coalesce(ndcnum IN (SELECT ndcnum FROM listed), false) AS exact,
           coalesce(repaired IN (SELECT repaired FROM listed), false) AS matches
    FROM rx_claims LEFT JOIN codes USING (ndcnum)
)
SELECT year, count(*) AS n_claims, count(*) FILTER (repaired <> ndcnum) AS n_repaired,
       count(*) FILTER (repaired IS NULL) AS n_unrepairable,
       count(*) FILTER (exact) AS n_exact, count(*) FILTER (matches AND NOT exact) AS n_missed,
       count(DISTINCT enrolid) FILTER (matches AND NOT exact) AS n_affected_people,
       count(DISTINCT enrolid) FILTER (matches OR exact) - count(DISTINCT enrolid) FILTER (exact)
           AS n_missed_people
FROM claims GROUP BY ROLLUP (year)
