-- The area of residence of each enrolled month.
-- uses: enrolled_months
SELECT enrolid, first_date, msa, region_name, urban, median_income
FROM enrolled_months LEFT JOIN areas USING (msa)
