WITH rates AS (
    SELECT column_name, category, count(*) AS n, count(churned) AS n_labelled,
           avg(churned) AS churn_rate
    FROM customer_history UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        job, marital, education, credit_default, has_loan, has_credit_card
    ))
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY column_name ORDER BY churn_rate DESC NULLS LAST, category NULLS LAST
)::INT AS place
FROM rates
