-- Each year's claims at every stage of the study, and its household rate ratio.
-- uses: opioid_fills, cohort_claims, pooled_counts
SELECT y::INT AS year,
       (SELECT count(*) FROM rx_claims c WHERE c.year = y) AS n_claims,
       (SELECT count(*) FROM opioid_fills c WHERE c.year = y) AS n_fills,
       (SELECT count(*) FROM cohort_claims c WHERE c.year = y) AS n_cohort_fills,
       coalesce(sum(n_enroll * prior_opioid_fam_expose), 0)::BIGINT AS months_exposed,
       coalesce(sum(n_overdose * prior_opioid_fam_expose), 0)::BIGINT AS cases_exposed,
       coalesce(sum(n_enroll), 0)::BIGINT - months_exposed AS months_unexposed,
       coalesce(sum(n_overdose), 0)::BIGINT - cases_exposed AS cases_unexposed,
       cases_exposed / nullif(months_exposed, 0)
           / (nullif(cases_unexposed, 0) / months_unexposed) AS irr
FROM range(2001, 2021) AS years(y) LEFT JOIN pooled_counts p ON p.year = y
GROUP BY y
