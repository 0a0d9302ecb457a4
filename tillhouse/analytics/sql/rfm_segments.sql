WITH scored AS (
    SELECT customer_id, days_idle AS recency_days, txn_count AS frequency, total_volume AS monetary,
           ntile(5) OVER (ORDER BY days_idle DESC, customer_id)::INT AS r,
           ntile(5) OVER (ORDER BY txn_count, customer_id)::INT AS f,
           ntile(5) OVER (ORDER BY total_volume, customer_id)::INT AS m
    FROM ${customer_360} WHERE txn_count > 0
)
SELECT customer_id, recency_days, frequency, monetary, r AS r_score, f AS f_score, m AS m_score,
       concat(r, f, m) AS rfm_code,
       CASE WHEN r = 5 AND f >= 4 AND m >= 4 THEN 'Champions'
            WHEN r >= 4 AND f >= 3 AND m >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 AND f <= 2 THEN 'New / Promising'
            WHEN r = 3 AND f >= 3 THEN 'Potential Loyalist'
            WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'At Risk — High Value'
            WHEN r = 1 AND f = 1 THEN 'Lost / Hibernating'
            ELSE 'Need Attention' END AS segment
FROM scored
