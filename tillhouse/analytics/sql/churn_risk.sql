SELECT customer_id, state, txn_count AS lifetime_txns, total_volume AS lifetime_volume, days_idle,
       CASE WHEN days_idle IS NULL THEN 'Inactive' WHEN days_idle >= 180 THEN 'Critical'
            WHEN days_idle >= 90 THEN 'High' WHEN days_idle >= 45 THEN 'Medium' ELSE 'Low' END AS risk_tier,
       (CASE WHEN days_idle IS NULL THEN 95 WHEN days_idle >= 180 THEN 90 WHEN days_idle >= 90 THEN 70
             WHEN days_idle >= 45 THEN 45 WHEN days_idle >= 15 THEN 25 ELSE 10 END
        - least(0.02 * txn_count, 20))::DECIMAL(6, 2) AS risk_score
FROM ${customer_360}
