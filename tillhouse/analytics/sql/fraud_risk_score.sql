SELECT customer_id, count(*) AS txn_count, sum(amount) AS total_volume,
       count(*) FILTER (is_near_limit) AS near_count, count(DISTINCT branch_id) AS branch_count,
       (if(near_count >= 5, 30, if(near_count >= 2, 15, 0))
        + if(max(amount_z) > 4, 25, 0)
        + least(4 * branch_count, 20)
        + if(2 * count(*) FILTER (is_weekend) > count(*), 15, 0)
        + least(0.05 * count(*), 10))::DECIMAL(6, 2) AS risk_score
FROM ${scored_facts}
GROUP BY customer_id
