-- Covariates of household-exposed and unexposed person-time.
-- uses: analysis_panel, history_covariates, area_covariates
WITH names AS (
    SELECT unnest(list) AS covariate, generate_subscripts(list, 1) AS position
    FROM (SELECT ['age', 'female', 'dependent', 'fam_size', 'prior_opioid', 'urban',
                  'median_income', 'comorbidity_index', 'hiv', 'liver', 'kidney', 'lung',
                  'diabetes', 'heart', 'cancer', 'depression', 'anxiety', 'mood', 'tobacco',
                  'drug_use', 'alcohol', 'pain'] AS list)
), observations AS (
    SELECT exposed, unnest(list) AS value, generate_subscripts(list, 1) AS position
    FROM (SELECT prior_opioid_fam_expose = 1 AS exposed,
                 [age, (sex = 2)::INT, dependent, fam_size, prior_opioid, urban::INT,
                  median_income, comorbidity_index, hiv, liver, kidney, lung, diabetes, heart,
                  cancer, depression, anxiety, mood, tobacco, drug_use, alcohol, pain] AS list
          FROM analysis_panel JOIN history_covariates USING (enrolid, first_date)
          JOIN area_covariates USING (enrolid, first_date))
)
SELECT covariate, count(value) FILTER (exposed) AS n_exposed,
       count(value) FILTER (NOT exposed) AS n_unexposed,
       avg(value) FILTER (exposed) AS mean_exposed,
       avg(value) FILTER (NOT exposed) AS mean_unexposed,
       (mean_exposed - mean_unexposed)
       / nullif(sqrt((var_pop(value) FILTER (exposed)
                      + var_pop(value) FILTER (NOT exposed)) / 2), 0) AS std_difference
FROM names LEFT JOIN observations USING (position) GROUP BY covariate
