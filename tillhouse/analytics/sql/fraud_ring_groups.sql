WITH RECURSIVE links AS (
    SELECT account_id, related_account_id, amount FROM bank_transactions
    WHERE transaction_type = 'Transfer' AND amount >= 9000 AND related_account_id <> account_id
),
neighbours(here, there) AS (
    SELECT account_id, related_account_id FROM links UNION SELECT related_account_id, account_id FROM links
),
reach(account_id, reached) AS (
    SELECT here, here FROM neighbours
    UNION
    SELECT account_id, there FROM reach JOIN neighbours ON here = reached
),
members AS (SELECT account_id, min(reached) AS ring_id, count(*) AS ring_size FROM reach GROUP BY account_id)
SELECT account_id, ring_id, ring_size, ring_transfers, ring_volume
FROM members
JOIN (SELECT ring_id, count(*) AS ring_transfers, sum(amount) AS ring_volume
      FROM links JOIN members USING (account_id) GROUP BY ring_id) USING (ring_id)
WHERE ring_size >= 3
