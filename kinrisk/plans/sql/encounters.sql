-- The dated diagnoses of both care settings, under the insurer's id.
SELECT enrolid, dx, admdate, disdate, inpatient, emergency
FROM (SELECT new_enrolid, dx, admdate, disdate, 1 AS inpatient, false AS emergency
      FROM inpatient_visits
      UNION ALL
      SELECT new_enrolid, dx, svcdate, svcdate, 0, emergency FROM outpatient_visits)
JOIN crosswalk USING (new_enrolid)
WHERE admdate IS NOT NULL
