-- The supply left at each next fill.
-- uses: opioid_fills
WITH days AS (
    SELECT enrolid, svcdate, sum(daysupp)::BIGINT AS supply FROM opioid_fills
    WHERE enrolid IS NOT NULL AND svcdate IS NOT NULL AND daysupp > 0 GROUP BY ALL
)
SELECT *, lead(svcdate) OVER history AS next_svcdate,
       CASE WHEN next_svcdate IS NOT NULL
            THEN greatest(supply - (next_svcdate - svcdate), 0) END AS leftover,
       leftover - lead(supply) OVER history AS oversupply
FROM days WINDOW history AS (PARTITION BY enrolid ORDER BY svcdate)
