WITH once AS (SELECT DISTINCT * FROM bank_transactions)
SELECT account_id, customer_id, balance, count(transaction_id) AS transaction_count,
       coalesce(sum(amount) FILTER (txn_type = 'withdrawal'), 0)::DECIMAL(28, 2)
           AS total_withdrawals,
       coalesce(sum(amount) FILTER (txn_type = 'deposit'), 0)::DECIMAL(28, 2)
           AS total_deposits,
       max(booked_at) AS last_booked_at
FROM bank_accounts
LEFT JOIN once USING (account_id)
GROUP BY ALL
