-- Each opioid fill with every month whose lookback holds it.
-- uses: opioid_fills, lookback_days
SELECT *, floor(enrolid / 100)::BIGINT AS efamid
FROM opioid_fills JOIN lookback_days USING (svcdate)
