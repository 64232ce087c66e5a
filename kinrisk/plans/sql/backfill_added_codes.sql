-- The person-months whose exposure differs between list A and both lists.
-- uses: enrolled_months, recent_fills
SELECT m.enrolid, first_date, bool_or(in_a AND f.enrolid = m.enrolid)::INT AS old_own,
       bool_or(in_a AND f.enrolid <> m.enrolid)::INT AS old_fam,
       bool_or(f.enrolid = m.enrolid)::INT AS new_own,
       bool_or(f.enrolid <> m.enrolid)::INT AS new_fam
FROM enrolled_months m
JOIN (SELECT *, EXISTS (FROM opioid_code_lists l
                        WHERE l.ndcnum = r.ndcnum AND list_name = 'A') AS in_a
      FROM recent_fills r) f USING (efamid, first_date)
GROUP BY m.enrolid, first_date HAVING old_own <> new_own OR old_fam <> new_fam
