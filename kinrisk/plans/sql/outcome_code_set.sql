-- The diagnosis codes of opioid overdose.
SELECT 'Opioid Overdose' AS dx_name_long, 'opioid_overdose' AS icd_group, code, icd_version
FROM (SELECT code, icd_version FROM dx_vocabulary
      WHERE icd_version = 9 AND code LIKE '9650%'
         OR icd_version = 10 AND regexp_matches(code, '^T40[0-4]')
      UNION
      SELECT unnest(['E8500', 'E8501', 'E8502']), 9)
