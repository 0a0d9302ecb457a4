"""Data layer for the executive dashboard: the wide table, filters and per-tab metrics."""
