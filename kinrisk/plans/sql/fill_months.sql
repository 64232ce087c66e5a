-- Opioid fills per person and month of service.
-- uses: opioid_fills
SELECT enrolid, date_trunc('month', svcdate)::DATE AS service_month, count(*) AS n_fills,
       coalesce(sum(daysupp) FILTER (daysupp > 0), 0)::BIGINT AS days_supply,
       max(svcdate) AS last_svcdate, min(year) AS first_year, max(year) AS last_year
FROM opioid_fills WHERE enrolid IS NOT NULL AND svcdate IS NOT NULL GROUP BY ALL
