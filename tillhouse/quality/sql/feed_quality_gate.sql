WITH staged AS (
    SELECT 'bronze' AS zone_name, * FROM ${typed_feed}
    UNION ALL SELECT 'silver', * FROM ${clean_feed}
    UNION ALL SELECT 'gold', * FROM ${clean_feed} SEMI JOIN accounts USING (account_id) WHERE transaction_id IS NOT NULL
),
measured AS (
    SELECT zone_name, count(*) AS n,
           100 * (count(transaction_id) + count(s.account_id) + count(amount)) / (3 * n) AS filled,
           100 * count(DISTINCT [transaction_id]) / n AS distinct_ids,
           100 * (n - count(*) FILTER (amount NOT BETWEEN 0.01 AND 1000000000)) / n AS in_range,
           100 * count(a.account_id) / n AS linked
    FROM staged s LEFT JOIN accounts a ON a.account_id = s.account_id
    GROUP BY zone_name
)
SELECT zone_name, coalesce(n, 0) AS row_count, coalesce(filled, 0) AS completeness,
       coalesce(distinct_ids, 100) AS uniqueness, coalesce(in_range, 100) AS validity,
       coalesce(linked, 100) AS integrity,
       least(0.4 * completeness + 0.2 * uniqueness + 0.3 * validity + 0.1 * integrity,
             if(least(completeness, uniqueness, integrity) < 100, 80, 100)) AS score,
       score >= minimum AS passed
FROM (VALUES ('bronze', 80), ('silver', 95), ('gold', 99)) zones(zone_name, minimum)
LEFT JOIN measured USING (zone_name)
