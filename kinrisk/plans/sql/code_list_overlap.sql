-- Which list has each code, and what depends on it.
WITH codes AS (
    SELECT ndcnum, count(*) FILTER (list_name = 'A') AS rows_a,
           count(*) FILTER (list_name = 'B') AS rows_b
    FROM opioid_code_lists WHERE ndcnum IS NOT NULL GROUP BY ndcnum
)
SELECT ndcnum,
       CASE WHEN rows_b = 0 THEN 'only_a' WHEN rows_a = 0 THEN 'only_b'
            ELSE 'both' END AS membership,
       rows_a, rows_b, ndcnum IN (SELECT ndcnum FROM drug_dictionary) AS in_dictionary,
       (SELECT count(*) FROM rx_claims r WHERE r.ndcnum = c.ndcnum) AS n_claims,
       (SELECT count(DISTINCT enrolid) FROM rx_claims r WHERE r.ndcnum = c.ndcnum) AS n_people
FROM codes c
