-- Own and household exposure per type of opioid.
-- uses: enrolled_months, recent_fills
SELECT m.enrolid, first_date,
       coalesce(nullif(lower(trim(gennme, ' ')), ''), 'unknown') AS opioid_type,
       bool_or(f.enrolid = m.enrolid)::INT AS prior_opioid,
       bool_or(f.enrolid <> m.enrolid)::INT AS prior_opioid_fam_expose
FROM enrolled_months m JOIN recent_fills f USING (efamid, first_date)
LEFT JOIN drug_dictionary USING (ndcnum)
GROUP BY ALL
