WITH numbers AS (
    FROM (
        SELECT customer_id, submitted_at, age::DOUBLE AS age, balance,
               transaction_count::DOUBLE AS transaction_count, total_withdrawals, total_deposits
        FROM new_customers
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        age, balance, transaction_count, total_withdrawals, total_deposits
    ))
), incoming AS (
    FROM new_customers UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        job, marital, education, credit_default, has_loan, has_credit_card
    ))
), known AS (
    FROM customer_history UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        job, marital, education, credit_default, has_loan, has_credit_card
    ))
), problems AS (
    SELECT column_name, 'missing_number' AS problem, NULL AS category, customer_id, submitted_at
    FROM numbers WHERE value IS NULL OR NOT isfinite(value)
    UNION ALL
    SELECT column_name, 'null_category', NULL, customer_id, submitted_at
    FROM incoming WHERE category IS NULL
    UNION ALL
    SELECT column_name, 'unseen_category', category, customer_id, submitted_at
    FROM incoming ANTI JOIN known USING (column_name, category) WHERE category IS NOT NULL
)
SELECT column_name, problem, category, count(*) AS n_rows,
       count(DISTINCT customer_id) AS n_customers, min(submitted_at) AS first_seen
FROM problems
GROUP BY ALL
