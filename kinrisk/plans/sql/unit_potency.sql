-- The potency and units of every opioid fill.
-- uses: opioid_fills
SELECT enrolid, ndcnum, svcdate, dose_unit,
       CASE WHEN strength > 0 AND mme_factor > 0
            THEN (strength * mme_factor)::DOUBLE END AS mme_per_unit,
       CASE WHEN metqty > 0 THEN metqty END AS units, mme_per_unit * units AS total_mme
FROM opioid_fills LEFT JOIN drug_dictionary USING (ndcnum)
