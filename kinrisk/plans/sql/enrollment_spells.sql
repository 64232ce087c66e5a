-- Monthly enrollment records merged per person and place.
WITH records AS (
    SELECT new_enrolid, egeoloc, msa, dtstart, dtend, count(*) AS n
    FROM enrollment_detail WHERE dtstart <= dtend GROUP BY ALL
), marked AS (
    SELECT *, coalesce(dtstart > 1 + max(dtend) OVER earlier, true) AS opens FROM records
    WINDOW earlier AS (PARTITION BY new_enrolid, egeoloc, msa ORDER BY dtstart, dtend
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY new_enrolid, egeoloc, msa
                                    ORDER BY dtstart, dtend) AS spell
    FROM marked
)
SELECT new_enrolid, egeoloc, msa, min(dtstart) AS dtstart, max(dtend) AS dtend,
       sum(n)::BIGINT AS n_records
FROM numbered GROUP BY new_enrolid, egeoloc, msa, spell
