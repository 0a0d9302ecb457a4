SELECT 'executive_kpi' AS view_name, 'SUCCESS' AS status, count(*) AS row_count FROM ${executive_kpi}
UNION ALL SELECT 'branch_performance', 'SUCCESS', count(*) FROM ${branch_performance}
UNION ALL SELECT 'customer_360', 'SUCCESS', count(*) FROM ${customer_360}
UNION ALL SELECT 'monthly_trend', 'SUCCESS', count(*) FROM ${monthly_trend}
UNION ALL SELECT 'loan_portfolio', 'SUCCESS', count(*) FROM ${loan_portfolio}
UNION ALL SELECT 'rfm_segments', 'SUCCESS', count(*) FROM ${rfm_segments}
UNION ALL SELECT 'clv_projection', 'SUCCESS', count(*) FROM ${clv_projection}
UNION ALL SELECT 'churn_risk', 'SUCCESS', count(*) FROM ${churn_risk}
UNION ALL SELECT 'cohort_retention', 'SUCCESS', count(*) FROM ${cohort_retention}
UNION ALL SELECT 'branch_efficiency', 'SUCCESS', count(*) FROM ${branch_efficiency}
UNION ALL SELECT 'state_league', 'SUCCESS', count(*) FROM ${state_league}
UNION ALL SELECT 'branch_daily_anomaly', 'SUCCESS', count(*) FROM ${branch_daily_anomaly}
UNION ALL SELECT 'customer_behavior_shift', 'SUCCESS', count(*) FROM ${customer_behavior_shift}
UNION ALL SELECT 'fraud_risk_score', 'SUCCESS', count(*) FROM ${fraud_risk_score}
