"""Reports on booked transactions and loans: bank-wide metrics, branches, customers, fraud and KPIs."""
