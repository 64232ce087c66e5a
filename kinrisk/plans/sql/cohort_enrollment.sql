-- The spells of the case cohort.
-- uses: enrollment_spells, normalize_enrollees
SELECT DISTINCT enrolid, new_enrolid, dtstart, dtend, egeoloc, msa, dobyr, sex,
       floor(enrolid / 100)::BIGINT AS efamid
FROM enrollment_spells JOIN normalize_enrollees USING (new_enrolid)
JOIN crosswalk USING (new_enrolid)
WHERE in_cohort
