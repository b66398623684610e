WITH once AS (SELECT DISTINCT * FROM bank_transactions),
extracted AS (
    SELECT customer_id, count(*) AS extract_count,
           coalesce(sum(amount) FILTER (txn_type = 'deposit'), 0) AS extract_deposits
    FROM bank_customers
    JOIN bank_accounts USING (customer_id)
    JOIN bank_transactions USING (account_id)
    LEFT JOIN bank_products USING (customer_id)
    GROUP BY ALL
), actual AS (
    SELECT customer_id, count(*) AS true_count,
           coalesce(sum(amount) FILTER (txn_type = 'deposit'), 0) AS true_deposits
    FROM bank_accounts
    JOIN once USING (account_id)
    GROUP BY ALL
)
SELECT customer_id,
       (SELECT count(*) FROM bank_customers WHERE customer_id = actual.customer_id)
           AS customer_rows,
       (SELECT count(*) FROM bank_products WHERE customer_id = actual.customer_id) AS product_rows,
       (
           SELECT count(*) FROM bank_accounts JOIN bank_transactions USING (account_id)
           WHERE customer_id = actual.customer_id
       ) AS transaction_rows,
       extract_count, true_count,
       extract_deposits::DECIMAL(28, 2) AS extract_deposits,
       true_deposits::DECIMAL(28, 2) AS true_deposits
FROM actual
JOIN extracted USING (customer_id)
WHERE extract_count > true_count
