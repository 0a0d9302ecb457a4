WITH subjects AS (
    SELECT customer_id, min(requested_at) AS erased_at
    FROM service_requests SEMI JOIN customers USING (customer_id)
    WHERE request_type = 'DataAccess'
    GROUP BY customer_id
),
stored AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, * FROM customers
    UNION ALL BY NAME SELECT DISTINCT 'customer_changes' AS table_name, change_id AS row_id, * FROM customer_changes
)
SELECT table_name, row_id, customer_id,
       if(erased_at IS NULL, first_name, NULL) AS first_name, if(erased_at IS NULL, last_name, NULL) AS last_name,
       if(erased_at IS NULL, email, NULL) AS email, if(erased_at IS NULL, phone, NULL) AS phone,
       if(erased_at IS NULL, address, NULL) AS address, if(erased_at IS NULL, date_of_birth, NULL) AS date_of_birth,
       city, state, erased_at IS NOT NULL AS is_erased, erased_at
FROM stored LEFT JOIN subjects USING (customer_id)
