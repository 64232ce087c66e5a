-- Each person's stock, stepping from one fill day to the next.
-- uses: oversupply
WITH RECURSIVE stock AS (
    (SELECT enrolid, svcdate, next_svcdate, supply, 0::BIGINT AS carried,
            0::BIGINT AS uncovered_days
     FROM oversupply QUALIFY row_number() OVER (PARTITION BY enrolid ORDER BY svcdate) = 1)
    UNION ALL
    SELECT d.enrolid, d.svcdate, d.next_svcdate, d.supply,
           greatest(s.carried + s.supply - (d.svcdate - s.svcdate), 0),
           greatest((d.svcdate - s.svcdate) - s.carried - s.supply, 0)
    FROM stock s JOIN oversupply d ON d.enrolid = s.enrolid AND d.svcdate = s.next_svcdate
)
SELECT enrolid, svcdate, supply, carried, carried + supply AS on_hand, uncovered_days FROM stock
