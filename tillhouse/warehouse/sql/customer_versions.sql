-- The versions of the customer dimension, without their surrogate keys.
WITH states AS (
    SELECT customer_id, first_name, last_name, city, state, DATE '1900-01-01' AS effective_date FROM customers
    UNION ALL BY NAME
    SELECT *, changed_at::DATE AS effective_date FROM customer_changes
),
daily AS (
    SELECT * FROM states
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date
                               ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
versions AS (
    SELECT * FROM daily
    QUALIFY [first_name, last_name, city, state] IS DISTINCT FROM
            lag([first_name, last_name, city, state]) OVER (PARTITION BY customer_id ORDER BY effective_date)
)
SELECT customer_id, first_name, last_name, city, state, effective_date,
       lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) - 1 AS expiration_date,
       expiration_date IS NULL AS is_current
FROM versions
