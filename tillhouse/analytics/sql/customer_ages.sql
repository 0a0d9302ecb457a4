-- Each customer's age on the reporting day, grouped in both of the bank's ways.
SELECT customer_id, age_years,
       CASE WHEN age_years BETWEEN 0 AND 23 THEN '18-24' WHEN age_years BETWEEN 24 AND 34 THEN '25-35'
            WHEN age_years BETWEEN 35 AND 49 THEN '36-50' WHEN age_years BETWEEN 50 AND 149 THEN '51+'
       END AS group_by_days,
       CASE WHEN years < 25 THEN '18-24' WHEN years <= 35 THEN '25-35'
            WHEN years <= 50 THEN '36-50' WHEN years > 50 THEN '51+'
       END AS group_by_year
FROM (SELECT customer_id, floor((DATE '2025-12-31' - date_of_birth) / 365)::INT AS age_years,
             2025 - year(date_of_birth) AS years
      FROM customers)
