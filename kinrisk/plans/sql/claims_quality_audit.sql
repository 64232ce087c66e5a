-- The defects of each pharmacy delivery.
SELECT year, source, count(*) AS n_claims,
       count(*) - count(DISTINCT (enrolid, ndcnum, svcdate, month, daysupp, qty, metqty, refill,
                                  pddate)) AS n_repeats,
       count(*) FILTER (enrolid IS NULL OR ndcnum IS NULL OR svcdate IS NULL) AS n_incomplete,
       count(*) FILTER (NOT regexp_full_match(ndcnum, '[0-9]{11}')) AS n_malformed_code,
       count(ndcnum) FILTER (NOT is_known) AS n_unknown_code,
       count(*) FILTER (coalesce(daysupp, 0) <= 0 OR coalesce(metqty, 0) <= 0) AS n_bad_amount,
       count(*) FILTER (year(svcdate) <> year) AS n_other_year,
       count(*) FILTER (pddate - svcdate > 90) AS n_paid_late,
       count(enrolid) FILTER (svcdate IS NOT NULL AND NOT is_enrolled) AS n_unenrolled
FROM (SELECT *, EXISTS (FROM drug_dictionary d WHERE d.ndcnum = c.ndcnum) AS is_known,
             EXISTS (FROM spells s WHERE s.enrolid = c.enrolid
                     AND svcdate BETWEEN dtstart AND dtend) AS is_enrolled
      FROM rx_claims c)
GROUP BY year, source
