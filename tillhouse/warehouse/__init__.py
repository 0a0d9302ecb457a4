"""The star schema: dimensions with their history, fact tables, balance snapshots and stored aggregates."""
