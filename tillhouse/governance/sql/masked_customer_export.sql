SELECT 'executive' AS reader_role, customer_id, first_name, last_name, email, phone, address, city, state, date_of_birth
FROM customers
UNION ALL
SELECT 'analyst', customer_id, first_name, last_name, left(email, 1) || 'XXX@XXXX.com',
       '+20XXXXXX' || if(length(phone) <= 4, '', right(phone, 4)), if(address IS NULL, NULL, 'xxxx'),
       city, state, date_of_birth
FROM customers
