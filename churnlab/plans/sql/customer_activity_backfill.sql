WITH once AS (SELECT DISTINCT * FROM bank_transactions),
account_months AS (
    SELECT account_id, customer_id,
           last_day(DATE '2023-06-01' + to_months(unnest(range(12))::INT)) AS month_end
    FROM bank_accounts
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, month_end, count(transaction_id) AS transaction_count,
       coalesce(sum(amount) FILTER (txn_type = 'withdrawal'), 0)::DECIMAL(28, 2)
           AS total_withdrawals,
       coalesce(sum(amount) FILTER (txn_type = 'deposit'), 0)::DECIMAL(28, 2)
           AS total_deposits
FROM account_months
LEFT JOIN once
  ON once.account_id = account_months.account_id
 AND (received_at AT TIME ZONE 'UTC')::DATE <= month_end
GROUP BY ALL
