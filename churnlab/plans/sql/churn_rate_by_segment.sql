WITH filled AS (
    SELECT coalesce(job, 'unknown') AS job, coalesce(marital, 'unknown') AS marital,
           coalesce(education, 'unknown') AS education, age, balance, churned
    FROM customer_history
)
SELECT job, marital, education, count(*) AS n, avg(age) AS avg_age,
       avg(balance) FILTER (isfinite(balance)) AS avg_balance, avg(churned) AS churn_rate
FROM filled
GROUP BY CUBE (job, marital, education)
HAVING count(*) > 0
