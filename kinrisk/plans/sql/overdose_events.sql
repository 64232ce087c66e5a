-- Overdose events with gaps and washout.
-- uses: outcomes_by_definition
SELECT enrolid, floor(enrolid / 100)::BIGINT AS efamid, * EXCLUDE (definition, enrolid)
FROM outcomes_by_definition WHERE definition = 'overdose'
