WITH pooled AS (
    SELECT *, false AS is_current FROM customer_history
    UNION ALL BY NAME
    SELECT *, true AS is_current FROM new_customers
), cells AS (
    FROM pooled UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        job, marital, education, credit_default, has_loan, has_credit_card
    ))
)
SELECT column_name, coalesce(category, 'unknown') AS category,
       count(*) FILTER (NOT is_current) AS n_reference, count(*) FILTER (is_current) AS n_current,
       avg(churned) FILTER (NOT is_current) AS rate_reference,
       avg(churned) FILTER (is_current) AS rate_current,
       rate_current - rate_reference AS rate_change
FROM cells
WHERE churned IN (0, 1)
GROUP BY 1, 2
