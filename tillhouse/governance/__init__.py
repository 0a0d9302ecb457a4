"""Data governance: row-level security, data masking, subject access requests and retention."""
