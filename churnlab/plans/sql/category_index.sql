WITH usable AS (
    SELECT * FROM customer_history
    WHERE churned IN (0, 1) AND age IS NOT NULL AND transaction_count IS NOT NULL
      AND isfinite(balance) AND isfinite(total_withdrawals) AND isfinite(total_deposits)
), counts AS (
    SELECT column_name, coalesce(category, 'unknown') AS category, count(*) AS n
    FROM usable UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        job, marital, education, credit_default, has_loan, has_credit_card
    ))
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) - 1 AS idx,
           count(*) OVER (PARTITION BY column_name) - 1 AS last_idx,
           list_position(
               ['job', 'marital', 'education', 'credit_default', 'has_loan', 'has_credit_card'],
               column_name
           ) AS column_no
    FROM counts
), dictionary AS (
    SELECT column_name, category, n, idx::INT AS idx,
           if(idx < last_idx,
              row_number() OVER (PARTITION BY idx < last_idx ORDER BY column_no, idx) - 1,
              NULL)::INT AS slot
    FROM ranked
)
SELECT * FROM dictionary
