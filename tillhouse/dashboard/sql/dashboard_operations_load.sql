WITH facts AS ${booked_facts},
by_day AS (SELECT *, unnest([dayname(txn_day), if(is_weekend, 'Weekend', NULL), 'All']) AS day_label FROM facts),
by_hour AS (SELECT *, unnest([strftime(transaction_date, '%H'), 'All']) AS hour_label FROM by_day)
SELECT day_label, hour_label, count(*) AS txn_count, sum(amount) AS volume,
       100 * count(*) / (SELECT count(*) FROM facts) AS share_pct,
       count(*) / count(DISTINCT txn_day) AS txns_per_day,
       row_number() OVER (PARTITION BY day_label ORDER BY hour_label = 'All', count(*) DESC, hour_label) = 1 AS is_peak
FROM by_hour
WHERE day_label IS NOT NULL
GROUP BY day_label, hour_label
