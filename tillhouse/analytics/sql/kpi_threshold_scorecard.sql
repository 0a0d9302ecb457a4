WITH facts AS ${booked_facts},
largest AS (SELECT sum(amount) AS volume FROM facts GROUP BY branch_id ORDER BY volume DESC LIMIT 5),
kpis(kpi_name, v) AS (
    SELECT 'npl_pct', 100 * sum(if(status = 'Defaulted', principal_amount, 0))::DOUBLE
                      / nullif(sum(principal_amount), 0) FROM loans
    UNION ALL SELECT 'concentration_pct', 100 * (SELECT sum(volume) FROM largest)::DOUBLE / nullif(sum(amount), 0)
              FROM facts
    UNION ALL SELECT 'weekend_pct', 100 * sum(if(is_weekend, amount, 0))::DOUBLE / nullif(sum(amount), 0) FROM facts
    UNION ALL SELECT 'churn_pct', 100 * avg(if(DATE '2025-12-31' - latest >= 90, 1, 0))
              FROM (SELECT max(txn_day) AS latest FROM facts GROUP BY customer_id)
    UNION ALL SELECT 'fraud_score', max(risk_score) FROM ${fraud_risk_score}
    UNION ALL SELECT 'gold_quality', score FROM ${feed_quality_gate} WHERE zone_name = 'gold'
)
SELECT kpi_name, v AS kpi_value,
       CASE WHEN v IS NULL THEN NULL
            WHEN kpi_name = 'npl_pct' THEN if(v <= 2, 'Green', if(v <= 5, 'Amber', 'Red'))
            WHEN kpi_name = 'concentration_pct' THEN if(v <= 20, 'Green', if(v <= 35, 'Amber', 'Red'))
            WHEN kpi_name = 'weekend_pct' THEN if(v < 15, NULL, if(v <= 35, 'Green', if(v <= 45, 'Amber', 'Red')))
            WHEN kpi_name = 'churn_pct' THEN if(v < 10, 'Green', if(v <= 20, 'Amber', 'Red'))
            WHEN kpi_name = 'fraud_score' THEN if(v < 30, 'Green', if(v < 60, 'Amber', 'Red'))
            ELSE if(v >= 99, 'Green', if(v >= 95, 'Amber', 'Red'))
       END AS band
FROM kpis
