-- Overdoses classed as fatal or not, and fatal ones without a claim.
-- uses: overdose_events
WITH died AS (
    SELECT enrolid, min(death_date) AS died_on
    FROM (SELECT *, unnest(contributing) AS cause FROM deaths)
    WHERE death_date IS NOT NULL AND regexp_matches(cause, '^T40[23]')
      AND regexp_matches(underlying, '^(X4[0-4]|X6[0-4]|X85|Y1[0-4])')
    GROUP BY enrolid
), claimed AS (
    SELECT DISTINCT enrolid, admdate AS overdose_date, 'claim' AS origin,
           coalesce(died_on - admdate BETWEEN 0 AND 30, false) AS fatal,
           CASE WHEN fatal THEN died_on END AS death_date
    FROM overdose_events LEFT JOIN died USING (enrolid)
)
SELECT * FROM claimed
UNION ALL
SELECT enrolid, died_on, 'death', true, died_on FROM died
WHERE enrolid NOT IN (SELECT enrolid FROM claimed WHERE fatal)
