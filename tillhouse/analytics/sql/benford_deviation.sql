WITH leads AS (
    SELECT branch_id, regexp_extract(amount::VARCHAR, '[1-9]')::INT AS digit FROM ${booked_facts} WHERE amount > 0
),
shares AS (
    SELECT branch_id, lead_digit::INT AS lead_digit, count(*) FILTER (digit = lead_digit) AS observed_count,
           observed_count / count(*) AS observed_share, log10(1 + 1 / lead_digit) AS expected_share
    FROM (SELECT *, unnest(range(1, 10)) AS lead_digit FROM leads)
    GROUP BY branch_id, lead_digit
)
SELECT *, avg(abs(observed_share - expected_share)) OVER (PARTITION BY branch_id) AS mean_abs_deviation
FROM shares
