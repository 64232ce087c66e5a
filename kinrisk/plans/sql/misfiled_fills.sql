-- Opioid fills that lie in the delivery of another year.
-- uses: opioid_fills
SELECT source, year, year(svcdate)::INT AS service_year, month(svcdate)::INT AS service_month,
       strftime(svcdate, '%y') AS service_shard, count(*) AS n_fills
FROM opioid_fills WHERE year(svcdate) <> year GROUP BY ALL
