WITH once AS (SELECT DISTINCT * FROM bank_transactions),
labels AS (
    SELECT customer_id, if(max(last_contact_date) < DATE '2024-02-29', 1, 0) AS churned
    FROM bank_customers
    GROUP BY customer_id
)
SELECT date_trunc('month', booked_at AT TIME ZONE 'UTC')::DATE AS month_start, churned,
       count(DISTINCT customer_id) AS n_customers, count(*) AS transaction_count,
       coalesce(sum(amount) FILTER (txn_type = 'withdrawal'), 0)::DECIMAL(28, 2)
           AS total_withdrawals,
       coalesce(sum(amount) FILTER (txn_type = 'deposit'), 0)::DECIMAL(28, 2)
           AS total_deposits
FROM once
JOIN bank_accounts USING (account_id)
JOIN labels USING (customer_id)
WHERE booked_at IS NOT NULL
GROUP BY ALL
