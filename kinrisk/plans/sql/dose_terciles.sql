-- Exact terciles of own and household monthly doses.
-- uses: household_dose
WITH doses AS (
    SELECT 'own' AS scope, round(own_mme, 6) AS mme FROM household_dose WHERE own_mme > 0
    UNION ALL
    SELECT 'household', round(fam_mme, 6) FROM household_dose WHERE fam_mme > 0
), cuts AS (
    SELECT scope, list(mme ORDER BY mme)[(count(*) + 2) // 3] AS lower_cut,
           list(mme ORDER BY mme)[(2 * count(*) + 2) // 3] AS upper_cut
    FROM doses GROUP BY scope
)
SELECT scope, CASE WHEN mme < lower_cut THEN 1 WHEN mme >= upper_cut THEN 3 ELSE 2 END AS tercile,
       count(*) AS n_months, min(mme) AS min_mme, max(mme) AS max_mme, avg(mme) AS mean_mme
FROM doses JOIN cuts USING (scope) GROUP BY ALL
