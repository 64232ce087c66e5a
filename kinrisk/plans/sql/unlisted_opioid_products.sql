-- Unlisted equivalents of listed opioids.
-- uses: opioid_fills
WITH products AS (
    SELECT d.ndcnum, d.generid, d.gennme, count(*) AS n_listed_equivalents
    FROM drug_dictionary d JOIN drug_dictionary equivalent USING (generid)
    WHERE NOT EXISTS (FROM opioid_code_lists l WHERE l.ndcnum = d.ndcnum)
      AND EXISTS (FROM opioid_code_lists l WHERE l.ndcnum = equivalent.ndcnum)
    GROUP BY ALL
), claims AS (
    SELECT ndcnum, enrolid, NOT EXISTS (FROM opioid_fills f WHERE f.enrolid = r.enrolid) AS missed
    FROM rx_claims r
)
SELECT p.*, count(c.ndcnum) AS n_claims, count(DISTINCT enrolid) AS n_people,
       count(DISTINCT enrolid) FILTER (missed) AS n_missed_people
FROM products p LEFT JOIN claims c ON c.ndcnum = p.ndcnum GROUP BY ALL
