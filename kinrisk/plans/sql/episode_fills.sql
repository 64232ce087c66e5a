-- Each usable opioid fill with the start of its episode.
-- uses: opioid_fills
WITH fills AS (
    SELECT enrolid, svcdate, daysupp FROM opioid_fills
    WHERE enrolid IS NOT NULL AND svcdate IS NOT NULL AND daysupp > 0
), starts AS (
    SELECT DISTINCT enrolid, svcdate AS episode_start FROM fills f
    WHERE NOT EXISTS (FROM fills earlier WHERE earlier.enrolid = f.enrolid
                      AND earlier.svcdate < f.svcdate
                      AND earlier.svcdate + earlier.daysupp + 30 >= f.svcdate)
)
SELECT f.*, episode_start
FROM fills f ASOF JOIN starts s ON s.enrolid = f.enrolid AND svcdate >= episode_start
