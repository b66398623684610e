WITH cells AS (
    SELECT churned, column_name, value
    FROM (
        SELECT churned, age::DOUBLE AS age, balance,
               transaction_count::DOUBLE AS transaction_count, total_withdrawals, total_deposits
        FROM customer_history
    ) UNPIVOT (value FOR column_name IN (
        age, balance, transaction_count, total_withdrawals, total_deposits
    ))
    WHERE isfinite(value) AND churned IN (0, 1)
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, churned ORDER BY value) AS at_or_below,
           count(*) OVER (PARTITION BY column_name, churned) AS n
    FROM cells
)
SELECT column_name, churned, percentile, n, min(value) AS quantile
FROM (SELECT *, unnest([1, 5, 25, 50, 75, 95, 99]) AS percentile FROM ranked)
WHERE 100 * at_or_below >= percentile * n
GROUP BY ALL
