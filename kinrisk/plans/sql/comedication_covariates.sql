-- Recent prescriptions of three other drug classes before each enrolled month.
-- uses: enrolled_months, lookback_days
SELECT enrolid, first_date,
       (count(*) FILTER (thercls = 'benzodiazepine') > 0)::INT AS benzodiazepine,
       (count(*) FILTER (thercls = 'stimulant') > 0)::INT AS stimulant,
       (count(*) FILTER (thercls = 'antidepressant') > 0)::INT AS antidepressant
FROM enrolled_months
LEFT JOIN (SELECT enrolid, first_date, thercls
           FROM rx_claims JOIN drug_dictionary USING (ndcnum) JOIN lookback_days USING (svcdate))
USING (enrolid, first_date)
GROUP BY ALL
