-- The main rate table as delivered, after repairing drug codes, and after netting reversals too.
-- uses: opioid_fills, lookback_days, month_calendar, cohort_enrollment, case_panel
WITH parts AS (
    SELECT ndcnum, trim(ndcnum, ' ') AS code, string_split(code, '-') AS part
    FROM (SELECT ndcnum FROM rx_claims UNION SELECT ndcnum FROM opioid_code_lists)
), codes AS (
    SELECT ndcnum,
           CASE WHEN regexp_full_match(code, '[0-9]{1,11}') THEN lpad(code, 11, '0')
                WHEN regexp_full_match(code, '[0-9]{1,5}-[0-9]{1,4}-[0-9]{1,2}')
                THEN lpad(part[1], 5, '0') || lpad(part[2], 4, '0') || lpad(part[3], 2, '0')
                ELSE ndcnum
           END AS repaired
    FROM parts
), mended AS (
    SELECT *, CASE WHEN daysupp < 0 OR metqty < 0 THEN -1 ELSE 1 END AS sign
    FROM rx_claims JOIN codes USING (ndcnum)
    WHERE repaired IN (SELECT repaired FROM opioid_code_lists JOIN codes USING (ndcnum))
), standing AS (
    FROM mended
    WINDOW alike AS (PARTITION BY enrolid, repaired, svcdate, sign * daysupp, sign * metqty + 0)
    QUALIFY sign = 1 AND row_number() OVER (alike ORDER BY sign DESC, year DESC)
                         > count(*) FILTER (sign = -1) OVER alike
), fills AS (
    SELECT *, floor(enrolid / 100)::BIGINT AS efamid
    FROM (SELECT 'delivered' AS stage, enrolid, svcdate, year FROM opioid_fills
          UNION ALL SELECT 'repaired', enrolid, svcdate, year FROM mended
          UNION ALL SELECT 'cleaned', enrolid, svcdate, year FROM standing)
    JOIN lookback_days USING (svcdate)
), seen AS (
    SELECT 'case' AS arm, * FROM fills WHERE enrolid IN (SELECT enrolid FROM cohort_enrollment)
    UNION ALL
    SELECT 'background', * FROM fills WHERE year = year(first_date)
), months AS (
    SELECT 'case' AS arm, enrolid, efamid, first_date, overdose_case FROM case_panel
    UNION ALL
    SELECT 'background', enrolid, floor(enrolid / 100)::BIGINT, first_date, 0
    FROM (SELECT DISTINCT enrolid, first_date, dobyr, sex
          FROM spells JOIN month_calendar ON dtstart <= first_date AND dtend >= last_date)
    WHERE enrolid NOT IN (SELECT enrolid FROM cohort_enrollment) AND first_date < DATE '2020-12-01'
), flagged AS (
    SELECT s.stage, overdose_case,
           EXISTS (FROM seen f WHERE f.stage = s.stage AND f.arm = m.arm
                   AND f.first_date = m.first_date AND f.enrolid = m.enrolid)::INT AS own,
           EXISTS (FROM seen f WHERE f.stage = s.stage AND f.arm = m.arm AND f.efamid = m.efamid
                   AND f.first_date = m.first_date AND f.enrolid <> m.enrolid)::INT AS fam
    FROM months m, (VALUES ('delivered'), ('repaired'), ('cleaned')) AS s(stage)
), counts AS (
    SELECT stage, ['none', 'own', 'household', 'both'][1 + own + 2 * fam] AS exposure,
           count(*) AS n_enroll, sum(overdose_case)::BIGINT AS n_overdose
    FROM flagged GROUP BY ALL
), ratios AS (
    SELECT *, 100000 * n_overdose / n_enroll AS rate,
           rate / nullif(max(rate) FILTER (exposure = 'none') OVER (PARTITION BY stage), 0) AS irr,
           max(n_overdose) FILTER (exposure = 'none') OVER (PARTITION BY stage) AS unexposed,
           CASE WHEN exposure <> 'none' AND irr > 0
                THEN 1.96 * sqrt(1 / n_overdose + 1 / unexposed) END AS margin
    FROM counts
)
SELECT * EXCLUDE (unexposed, margin), irr * exp(-margin) AS irr_low, irr * exp(margin) AS irr_high
FROM ratios
