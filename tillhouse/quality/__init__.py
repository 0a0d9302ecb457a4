"""Data quality: cleansing the feed, validation rules and scores, constraints, and drift."""
