"""Features and models: churn, loan default, anomalies, customer segments and forecasts."""
