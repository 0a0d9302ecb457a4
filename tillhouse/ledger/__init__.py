"""Core banking ledger batch jobs: feed validation, postings, transfers, account opening and auditing."""
