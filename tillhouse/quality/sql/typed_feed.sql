-- Every feed line with its amount and date converted, and the landed text beside them.
SELECT * EXCLUDE (amount, transaction_date), f.amount AS amount_text, f.transaction_date AS date_text,
       CASE WHEN regexp_full_match(trim(f.amount, ' '), '-?[0-9]{1,16}([.][0-9]{1,2})?')
            THEN try_cast(f.amount AS DECIMAL(18, 2)) END AS amount,
       CASE WHEN f.transaction_date
                 = strftime(try_strptime(f.transaction_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                 AND regexp_matches(f.transaction_date, '^[0-9]{4}-') AND f.transaction_date >= '0001'
            THEN try_cast(f.transaction_date AS TIMESTAMP) END AS transaction_date
FROM transaction_feed f
