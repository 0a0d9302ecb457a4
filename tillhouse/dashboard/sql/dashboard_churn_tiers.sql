SELECT tier_no, tier_name, count(customer_id) AS customer_count, coalesce(sum(frequency), 0)::BIGINT AS txn_count,
       coalesce(sum(monetary), 0) AS volume
FROM (VALUES (1, 'Active', 0, 14), (2, 'Watch', 15, 44), (3, 'Medium', 45, 89), (4, 'High', 90, 179),
             (5, 'Critical', 180, 9999)) tiers(tier_no, tier_name, fewest_days, most_days)
LEFT JOIN ${customer_measures} ON recency_days BETWEEN fewest_days AND most_days
GROUP BY tier_no, tier_name
