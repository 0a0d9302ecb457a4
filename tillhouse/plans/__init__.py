"""Multi-step jobs with per-step auditing: lake zones, core load, warehouse refresh and views."""
