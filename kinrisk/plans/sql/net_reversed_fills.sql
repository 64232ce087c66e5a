-- Per month, the fates of opioid claims and the exposure that rests only on reversed ones.
-- uses: opioid_fills, lookback_days, exposure_panel, month_calendar
WITH signed AS (
    SELECT *, CASE WHEN daysupp < 0 OR metqty < 0 THEN -1 ELSE 1 END AS sign
    FROM opioid_fills WHERE enrolid IS NOT NULL AND svcdate IS NOT NULL
), alike AS (
    SELECT enrolid, svcdate, count(*) FILTER (sign = 1) AS fills,
           count(*) FILTER (sign = -1) AS reversals, least(fills, reversals) AS pairs
    FROM signed GROUP BY enrolid, ndcnum, svcdate, sign * daysupp, sign * metqty + 0
), fates AS (
    SELECT date_trunc('month', svcdate)::DATE AS first_date, sum(fills - pairs) AS n_standing,
           sum(pairs) AS n_cancelled, sum(reversals - pairs) AS n_unmatched
    FROM alike GROUP BY ALL
), standing AS (
    SELECT enrolid, floor(enrolid / 100)::BIGINT AS efamid, first_date
    FROM alike JOIN lookback_days USING (svcdate) WHERE fills > pairs
), net AS (
    SELECT first_date, prior_opioid AS own, prior_opioid_fam_expose AS fam,
           EXISTS (FROM standing f WHERE f.first_date = p.first_date
                   AND f.enrolid = p.enrolid) AS own_stands,
           EXISTS (FROM standing f WHERE f.first_date = p.first_date AND f.efamid = p.efamid
                   AND f.enrolid <> p.enrolid) AS fam_stands
    FROM exposure_panel p
), exposures AS (
    SELECT first_date, sum(own) AS n_own, sum(own) FILTER (NOT own_stands) AS n_own_lost,
           sum(fam) AS n_fam, sum(fam) FILTER (NOT fam_stands) AS n_fam_lost
    FROM net GROUP BY ALL
)
SELECT first_date, coalesce(COLUMNS('^n_'), 0)::BIGINT
FROM month_calendar LEFT JOIN fates USING (first_date) LEFT JOIN exposures USING (first_date)
