SELECT landing_id, transaction_id, account_id, transaction_type, amount, transaction_date, description,
       related_account_id, channel
FROM ${clean_feed}
