-- The months of the study.
SELECT year(day)::INT AS year, month(day)::INT AS month, day::DATE AS first_date,
       last_day(day) AS last_date
FROM range(DATE '2001-01-01', DATE '2021-01-01', INTERVAL 1 MONTH) AS days(day)
