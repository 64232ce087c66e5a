-- The pharmacy claims of listed opioids.
SELECT * FROM rx_claims WHERE ndcnum IN (SELECT ndcnum FROM opioid_code_lists)
