-- Opioid fills packed per household and month.
-- uses: opioid_fills
SELECT floor(enrolid / 100)::BIGINT AS efamid, year, month, count(*) AS n_fills,
       list(struct_pack(enrolid, ndcnum, svcdate, daysupp, qty, metqty, refill, pddate)
            ORDER BY enrolid, ndcnum, svcdate NULLS FIRST, daysupp NULLS FIRST, qty NULLS FIRST,
                     metqty NULLS FIRST, refill NULLS FIRST, pddate NULLS FIRST) AS fills
FROM opioid_fills WHERE enrolid IS NOT NULL GROUP BY ALL
