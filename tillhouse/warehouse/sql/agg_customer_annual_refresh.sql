SELECT customer_id, year(txn_day)::INT AS txn_year, count(*) AS txn_count, sum(amount) AS total_volume,
       ((sign(total_volume) * (((200 * abs(total_volume))::HUGEINT + txn_count) // (2 * txn_count)))::BIGINT
        * 0.01)::DECIMAL(18, 2) AS avg_ticket
FROM ${booked_facts}
GROUP BY 1, 2
