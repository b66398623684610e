WITH once AS (SELECT DISTINCT * FROM bank_transactions)
SELECT customer_id, count(*) AS transaction_count,
       coalesce(sum(amount) FILTER (txn_type = 'withdrawal'), 0)::DECIMAL(28, 2)
           AS total_withdrawals,
       coalesce(sum(amount) FILTER (txn_type = 'deposit'), 0)::DECIMAL(28, 2)
           AS total_deposits,
       max(booked_at) AS last_booked_at
FROM once JOIN bank_accounts USING (account_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
