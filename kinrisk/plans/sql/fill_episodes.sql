-- Episodes of continuous prescription.
-- uses: episode_fills
SELECT enrolid, episode_start, max(svcdate + daysupp - 1) AS episode_end,
       (episode_end - episode_start + 1)::INT AS n_days, count(*) AS n_fills,
       CASE WHEN n_days > 30 THEN 'chronic' ELSE 'acute' END AS duration_class
FROM episode_fills GROUP BY enrolid, episode_start
