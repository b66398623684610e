WITH incoming AS (
    SELECT *, date_trunc('month', submitted_at AT TIME ZONE 'UTC')::DATE AS month_start
    FROM new_customers
), pooled AS (
    SELECT *, true AS is_current FROM incoming
    UNION ALL BY NAME
    SELECT *, false AS is_current,
           unnest((SELECT list(DISTINCT month_start) FROM incoming)) AS month_start
    FROM customer_history
), counts AS (
    SELECT month_start, column_name,
           count(*) FILTER (NOT is_current) AS r, count(*) FILTER (is_current) AS c
    FROM pooled UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        job, marital, education, credit_default, has_loan, has_credit_card
    ))
    GROUP BY month_start, column_name, coalesce(category, 'unknown')
), shares AS (
    SELECT *, (r + 0.5::DOUBLE) / sum(r + 0.5::DOUBLE) OVER cell AS p,
           (c + 0.5::DOUBLE) / sum(c + 0.5::DOUBLE) OVER cell AS q
    FROM counts
    WINDOW cell AS (PARTITION BY month_start, column_name)
)
SELECT month_start, column_name, sum(c)::BIGINT AS n_current,
       sum(if(r = 0, c, 0))::BIGINT AS n_unseen, sum((q - p) * ln(q / p)) AS psi,
       psi > 0.2 AS drifted
FROM shares
GROUP BY month_start, column_name
