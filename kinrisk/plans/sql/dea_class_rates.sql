-- Rates by controlled substance class.
-- uses: analysis_panel, recent_fills
WITH fills AS (
    SELECT enrolid, efamid, first_date,
           CASE WHEN dea_class BETWEEN 1 AND 8 THEN dea_class ELSE 8 END AS class
    FROM recent_fills LEFT JOIN drug_dictionary USING (ndcnum)
), months AS (
    SELECT DISTINCT scope, p.enrolid, p.first_date, overdose_case, coalesce(class, 0) AS dea_class
    FROM (SELECT *, unnest(['own', 'household']) AS scope FROM analysis_panel) p
    LEFT JOIN fills f ON f.efamid = p.efamid AND f.first_date = p.first_date
                     AND (f.enrolid = p.enrolid) = (scope = 'own')
), rates AS (
    SELECT scope, dea_class,
           count(*) AS n_enroll, sum(overdose_case)::BIGINT AS n_overdose,
           100000 * avg(overdose_case) AS rate
    FROM months GROUP BY ALL
)
SELECT *, rate / nullif(max(rate) FILTER (dea_class = 0) OVER peers, 0) AS irr
FROM rates WINDOW peers AS (PARTITION BY scope)
