WITH edges AS (
    SELECT list_transform(range(1, 10), lambda k: amounts[ceil(k * len(amounts) / 10)::BIGINT]) AS edges
    FROM (SELECT list(amount ORDER BY amount) AS amounts FROM bank_transactions HAVING count(*) > 0)
),
binned AS (
    SELECT month_start, len(list_filter(edges, lambda edge: edge < amount)) AS own_bin, unnest(range(10)) AS bin
    FROM edges, (SELECT NULL::DATE AS month_start, amount FROM bank_transactions
                 UNION ALL SELECT date_trunc('month', transaction_date)::DATE, amount FROM ${clean_feed})
),
shares AS (
    SELECT month_start, bin, count(*) AS txn_count, greatest(avg(if(own_bin = bin, 1, 0)), 0.0001) AS share
    FROM binned GROUP BY month_start, bin
)
SELECT now.month_start, now.txn_count, sum((now.share - base.share) * ln(now.share / base.share)) AS stability_index
FROM shares now JOIN shares base ON base.bin = now.bin AND base.month_start IS NULL
WHERE now.month_start IS NOT NULL
GROUP BY ALL
