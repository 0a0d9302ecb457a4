SELECT customer_id, count(*) AS txn_count, count(*) FILTER (at_night) AS night_count,
       sum(amount) FILTER (at_night) AS night_volume, night_count / txn_count AS night_share,
       max(transaction_date) FILTER (at_night) AS last_night_txn
FROM (SELECT *, hour(transaction_date) NOT BETWEEN 6 AND 21 AS at_night FROM ${booked_facts})
GROUP BY customer_id
HAVING night_count > 0
