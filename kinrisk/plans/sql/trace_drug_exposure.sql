-- Everybody who was enrolled in a household when an opioid patch was dispensed there.
-- uses: opioid_fills
WITH patches AS (
    SELECT ndcnum, gennme, enrolid AS filler, svcdate
    FROM opioid_fills JOIN drug_dictionary USING (ndcnum) WHERE dose_unit = 'patch'
)
SELECT ndcnum, enrolid, gennme, count(*) FILTER (filler = enrolid) AS n_own_fills,
       count(*) FILTER (filler <> enrolid) AS n_fam_fills,
       min(svcdate) AS first_svcdate, max(svcdate) AS last_svcdate
FROM patches JOIN (SELECT DISTINCT enrolid FROM spells) p
  ON floor(filler / 100)::BIGINT = floor(enrolid / 100)::BIGINT
WHERE EXISTS (FROM spells s WHERE s.enrolid = p.enrolid AND svcdate BETWEEN dtstart AND dtend)
GROUP BY ALL
