WITH names AS (
    SELECT unnest([
        'job', 'marital', 'education', 'credit_default', 'has_loan', 'has_credit_card'
    ]) AS column_name
), cells AS (
    FROM customer_history UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        job, marital, education, credit_default, has_loan, has_credit_card
    ))
)
SELECT column_name, count(category) AS n, count(record_id) - count(category) AS n_null,
       count(DISTINCT category) AS n_distinct,
       min(category) AS min_value, max(category) AS max_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY ALL
