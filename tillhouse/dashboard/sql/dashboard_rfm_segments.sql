-- Five times a whole number has whole numbers as its quintiles, so rounding removes all floating-point error.
WITH scaled AS (
    SELECT *, 5.0::DOUBLE * recency_days AS r5, 5.0::DOUBLE * row_number() OVER (ORDER BY frequency, customer_id) AS f5,
           (500 * monetary)::DOUBLE AS m5
    FROM ${customer_measures}
),
cut AS (
    SELECT *, quantile_cont(r5, [0.2, 0.4, 0.6, 0.8]) OVER () AS r_cuts,
           quantile_cont(f5, [0.2, 0.4, 0.6, 0.8]) OVER () AS f_cuts,
           quantile_cont(m5, [0.2, 0.4, 0.6, 0.8]) OVER () AS m_cuts
    FROM scaled
),
scored AS (
    SELECT *, (5 - len([q FOR q IN r_cuts IF round(q) < r5]))::INT AS r,
           (1 + len([q FOR q IN f_cuts IF round(q) < f5]))::INT AS f,
           (1 + len([q FOR q IN m_cuts IF round(q) < m5]))::INT AS m
    FROM cut
)
SELECT customer_id, recency_days, frequency, monetary, r AS r_score, f AS f_score, m AS m_score,
       CASE WHEN r = 5 AND f >= 4 AND m >= 4 THEN 'Champions'
            WHEN r >= 4 AND f >= 3 AND m >= 3 THEN 'Loyal'
            WHEN r >= 4 AND f <= 2 THEN 'New / Promising'
            WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'At Risk — High Value'
            WHEN r = 1 AND f = 1 THEN 'Hibernating'
            ELSE 'Need Attention' END AS segment
FROM scored
