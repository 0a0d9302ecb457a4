SELECT loan_id, principal_amount, interest_rate, term_months,
       coalesce(floor((start_date - date_of_birth) / 365), 0)::INT AS age_at_start,
       coalesce(DATE '2025-12-31' - start_date, 0)::INT AS loan_age_days,
       [(kind = loan_type)::INT FOR kind IN kinds[2:]] AS type_flags, status = 'Defaulted' AS defaulted
FROM (SELECT *, (SELECT list(DISTINCT loan_type ORDER BY loan_type) FROM loans) AS kinds FROM loans)
LEFT JOIN customers USING (customer_id)
