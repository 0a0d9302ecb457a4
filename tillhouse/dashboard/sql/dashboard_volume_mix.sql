WITH members AS (
    SELECT amount,
           unnest(['transaction_type', 'account_type', 'branch_state', 'branch_name', 'age_group', 'year', 'quarter',
                   'month']) AS breakdown,
           unnest([transaction_type, account_type, branch_state, branch_name, group_by_days, strftime(txn_day, '%Y'),
                   strftime(txn_day, '%Y-Q') || quarter(txn_day), strftime(txn_day, '%Y-%m')]) AS member_name
    FROM ${booked_facts} JOIN ${customer_ages} USING (customer_id)
)
SELECT breakdown, member_name, sum(amount) AS volume, count(*) AS txn_count,
       row_number() OVER (PARTITION BY breakdown ORDER BY volume DESC, member_name)::INT AS volume_position,
       row_number() OVER (PARTITION BY breakdown ORDER BY txn_count DESC, member_name)::INT AS count_position
FROM members
WHERE member_name IS NOT NULL
GROUP BY breakdown, member_name
