WITH customers AS (
    SELECT max(last_contact_date) AS last_contact FROM bank_customers GROUP BY customer_id
), cutoffs AS (
    SELECT months::INT AS months_silent,
           (DATE '2024-05-31' - to_months(months::INT))::DATE AS cutoff
    FROM range(1, 13) AS spans(months)
), counts AS (
    SELECT *, (SELECT count(*) FROM customers) AS n_customers,
           (SELECT count(*) FROM customers WHERE last_contact < cutoff) AS n_churned
    FROM cutoffs
)
SELECT *, n_churned / nullif(n_customers, 0) AS churn_rate FROM counts
