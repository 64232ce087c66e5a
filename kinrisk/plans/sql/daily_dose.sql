-- The daily dose of every opioid fill.
-- uses: opioid_fills
SELECT enrolid, ndcnum, svcdate, daysupp, metqty,
       CASE WHEN strength > 0 AND metqty > 0 AND daysupp > 0
            THEN strength * metqty / daysupp END AS daily_dose,
       CASE WHEN daily_dose > 0 AND mme_factor > 0 THEN daily_dose * mme_factor END AS mme_per_day
FROM opioid_fills LEFT JOIN drug_dictionary USING (ndcnum)
