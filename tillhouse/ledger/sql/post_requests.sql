WITH RECURSIVE asked AS (
    SELECT r.*, a.balance::DECIMAL(28, 2) AS opening,
           CASE WHEN a.status IS DISTINCT FROM 'Active' THEN 'not_active'
                WHEN coalesce(amount, 0) <= 0 THEN 'invalid_amount' END AS refusal,
           row_number() OVER (PARTITION BY r.account_id ORDER BY requested_at, request_id) AS place
    FROM (SELECT DISTINCT * FROM service_requests WHERE request_type IN ('Deposit', 'Withdrawal', 'Payment')) r
    LEFT JOIN accounts a ON a.account_id = r.account_id
),
walk(account_id, place, is_posted, balance) AS (
    SELECT account_id, 0::BIGINT, false, opening FROM asked WHERE place = 1 AND opening IS NOT NULL
    UNION ALL
    SELECT w.account_id, r.place, refusal IS NULL AND (request_type = 'Deposit' OR amount <= balance) AS goes_through,
           (balance + if(goes_through, if(request_type = 'Deposit', amount, -amount), 0))::DECIMAL(28, 2)
    FROM walk w JOIN asked r ON r.account_id = w.account_id AND r.place = w.place + 1
)
SELECT request_id, account_id, request_type, amount,
       coalesce(refusal, if(is_posted, 'posted', 'insufficient_funds')) AS outcome, balance AS balance_after
FROM asked LEFT JOIN walk USING (account_id, place)
