-- The months that follow each person's own opioid fills.
-- uses: recent_fills
SELECT DISTINCT enrolid, first_date FROM recent_fills WHERE enrolid IS NOT NULL
