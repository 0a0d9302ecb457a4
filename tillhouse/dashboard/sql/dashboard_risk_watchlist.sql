SELECT transaction_id, transaction_date, transaction_type, amount, branch_name, amount_z, risk_score,
       count(*) FILTER (abs(amount_z) >= 3) OVER () AS suspicious_count,
       count(*) FILTER (is_near_limit) OVER () AS near_limit_count,
       count(*) FILTER (risk_score >= 70) OVER () AS high_risk_count,
       median(risk_score) OVER () AS median_score
FROM ${scored_facts}
ORDER BY risk_score DESC, transaction_id
LIMIT 25
