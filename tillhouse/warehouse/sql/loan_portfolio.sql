WITH started AS (
    SELECT *, (principal_amount::DECIMAL(28, 2) * 100)::HUGEINT
              * (term_months - least(greatest(date_diff('month', start_date, DATE '2025-12-31'), 0), term_months))
              AS cent_months
    FROM loans WHERE start_date IS NOT NULL
)
SELECT loan_id, loan_type, principal_amount, interest_rate, term_months, status, start_date,
       CASE WHEN status = 'Paid' OR (status = 'Active' AND term_months <= 0) THEN 0
            WHEN status = 'Active'
            THEN (sign(cent_months) * ((2 * abs(cent_months) + term_months) // (2 * term_months::BIGINT)))::BIGINT
                 * 0.01
            ELSE principal_amount END::DECIMAL(18, 2) AS outstanding_balance,
       (DATE '2025-12-31' - start_date)::INT AS days_since_start,
       status = 'Active' AND start_date + to_months(term_months) < DATE '2025-12-31' AS is_delinquent,
       status = 'Defaulted' AS is_defaulted,
       branch_name, state AS branch_state, group_by_year AS age_group
FROM started JOIN branches USING (branch_id) JOIN ${customer_ages} USING (customer_id)
