-- The eight reported rate tables as one.
-- uses: rate_table, age_specific_rates, fatality_rates, dose_response_rates, dea_class_rates
-- uses: duration_response_rates, indication_rates, oversupply_rates
SELECT analysis, coalesce(stratum, 'all') AS stratum, category, n_enroll, n_overdose, rate, irr
FROM (
    SELECT 'rate_table' AS analysis, exposure AS category, * FROM rate_table
    UNION ALL BY NAME
    SELECT 'age_specific_rates' AS analysis, age_band AS stratum, exposure AS category, *
    FROM age_specific_rates
    UNION ALL BY NAME
    SELECT 'fatality_rates' AS analysis, outcome AS stratum, exposure AS category, *
    FROM fatality_rates
    UNION ALL BY NAME
    SELECT 'dose_response_rates' AS analysis, own_band::VARCHAR AS stratum,
           fam_band::VARCHAR AS category, *
    FROM dose_response_rates
    UNION ALL BY NAME
    SELECT 'dea_class_rates' AS analysis, scope AS stratum, dea_class::VARCHAR AS category, *
    FROM dea_class_rates
    UNION ALL BY NAME
    SELECT 'duration_response_rates' AS analysis, duration AS category, *
    FROM duration_response_rates
    UNION ALL BY NAME
    SELECT 'indication_rates' AS analysis, indication AS category, * FROM indication_rates
    UNION ALL BY NAME
    SELECT 'oversupply_rates' AS analysis, supply_state AS category, * FROM oversupply_rates
)
