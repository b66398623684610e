WITH once AS (SELECT DISTINCT * FROM bank_transactions),
profiles AS (
    SELECT * FROM bank_customers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY last_contact_date DESC NULLS LAST, age NULLS LAST, job NULLS LAST,
                 marital NULLS LAST, education NULLS LAST, credit_default NULLS LAST
    )
), balances AS (
    SELECT customer_id, count(*) AS n_accounts,
           sum(if(isfinite(balance), balance, NULL)::DECIMAL(28, 2))::DECIMAL(28, 2) AS balance
    FROM bank_accounts
    GROUP BY ALL
), holdings AS (
    SELECT customer_id,
           max(has_loan) FILTER (has_loan IN ('yes', 'no')) AS has_loan,
           max(has_credit_card) FILTER (has_credit_card IN ('yes', 'no')) AS has_credit_card
    FROM bank_products
    GROUP BY ALL
)
SELECT customer_id, age, job, marital, education, credit_default, n_accounts, balances.balance,
       count(transaction_id) AS transaction_count,
       coalesce(sum(amount) FILTER (txn_type = 'withdrawal'), 0)::DECIMAL(28, 2)
           AS total_withdrawals,
       coalesce(sum(amount) FILTER (txn_type = 'deposit'), 0)::DECIMAL(28, 2)
           AS total_deposits,
       has_loan, has_credit_card, if(last_contact_date < DATE '2024-02-29', 1, 0) AS churned
FROM profiles
JOIN balances USING (customer_id)
JOIN bank_accounts USING (customer_id)
LEFT JOIN once USING (account_id)
LEFT JOIN holdings USING (customer_id)
GROUP BY ALL
