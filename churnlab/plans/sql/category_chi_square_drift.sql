WITH names AS (
    SELECT unnest([
        'job', 'marital', 'education', 'credit_default', 'has_loan', 'has_credit_card', 'churned'
    ]) AS column_name
), pooled AS (
    SELECT *, false AS is_current FROM customer_history
    UNION ALL BY NAME
    SELECT *, true AS is_current FROM new_customers
), texts AS (
    SELECT is_current, column_name, coalesce(category, 'unknown') AS category
    FROM pooled UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        job, marital, education, credit_default, has_loan, has_credit_card
    ))
    UNION ALL
    SELECT is_current, 'churned', churned::VARCHAR FROM pooled WHERE churned IS NOT NULL
), counts AS (
    SELECT column_name, count(*) FILTER (NOT is_current) AS r, count(*) FILTER (is_current) AS c
    FROM texts
    GROUP BY column_name, category
), expected AS (
    SELECT *,
           nullif((r + c) * sum(r) OVER whole / sum(r + c) OVER whole, 0) AS expected_r,
           nullif((r + c) * sum(c) OVER whole / sum(r + c) OVER whole, 0) AS expected_c
    FROM counts
    WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name,
       coalesce(sum(r), 0)::BIGINT AS n_reference, coalesce(sum(c), 0)::BIGINT AS n_current,
       sum((r - expected_r) ^ 2 / expected_r + (c - expected_c) ^ 2 / expected_c) AS chi2,
       if(sum(r) * sum(c) > 0, count(*) - 1, NULL) AS dof,
       count(*) FILTER (r = 0) AS n_new, count(*) FILTER (c = 0) AS n_gone
FROM names LEFT JOIN expected USING (column_name)
GROUP BY column_name
