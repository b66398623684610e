-- The training values are simply repeated for every month.
WITH incoming AS (
    SELECT *, date_trunc('month', submitted_at AT TIME ZONE 'UTC')::DATE AS month_start
    FROM new_customers
), wanted AS (
    SELECT month_start, unnest([
        'age', 'balance', 'transaction_count', 'total_withdrawals', 'total_deposits'
    ]) AS column_name
    FROM (SELECT DISTINCT month_start FROM incoming)
), training_cells AS (
    SELECT column_name, value
    FROM (
        SELECT age::DOUBLE AS age, balance,
               transaction_count::DOUBLE AS transaction_count, total_withdrawals, total_deposits
        FROM customer_history
    ) UNPIVOT (value FOR column_name IN (
        age, balance, transaction_count, total_withdrawals, total_deposits
    ))
    WHERE isfinite(value)
), current_cells AS (
    SELECT month_start, column_name, value
    FROM (
        SELECT month_start, age::DOUBLE AS age, balance,
               transaction_count::DOUBLE AS transaction_count, total_withdrawals, total_deposits
        FROM incoming
    ) UNPIVOT (value FOR column_name IN (
        age, balance, transaction_count, total_withdrawals, total_deposits
    ))
    WHERE isfinite(value)
), cells AS (
    SELECT month_start, column_name, value, false AS is_current
    FROM wanted JOIN training_cells USING (column_name)
    UNION ALL
    SELECT *, true FROM current_cells
), steps AS (
    SELECT month_start, column_name, value,
           count(*) FILTER (NOT is_current) OVER (cell ORDER BY value) AS r,
           count(*) FILTER (is_current) OVER (cell ORDER BY value) AS c,
           count(*) FILTER (NOT is_current) OVER cell AS n_reference,
           count(*) FILTER (is_current) OVER cell AS n_current
    FROM cells
    WINDOW cell AS (PARTITION BY month_start, column_name)
), widest AS (
    SELECT *, abs(r * n_current - c * n_reference) / nullif(n_reference * n_current, 0) AS ks
    FROM steps
    QUALIFY row_number() OVER (PARTITION BY month_start, column_name ORDER BY ks DESC, value) = 1
)
SELECT month_start, column_name,
       coalesce(n_reference, 0) AS n_reference, coalesce(n_current, 0) AS n_current,
       ks, if(ks IS NULL, NULL, value) AS at_value, ks > 0.1 AS drifted
FROM wanted LEFT JOIN widest USING (month_start, column_name)
