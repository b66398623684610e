WITH summary AS (
    SELECT unnest(['avg_age', 'avg_balance', 'churn_rate']) AS stat_key,
           unnest([avg(age), avg(balance) FILTER (isfinite(balance)), avg(churned)]) AS stat_value
    FROM customer_history
)
SELECT stat_key, stat_value,
       CASE stat_key WHEN 'avg_age' THEN 'Average Age'
                     WHEN 'avg_balance' THEN 'Average Balance'
                     ELSE 'Overall Churn Rate' END AS caption,
       CASE stat_key WHEN 'avg_balance' THEN format('${:,.2f}', stat_value)
                     WHEN 'churn_rate' THEN format('{:.2f}%', stat_value * 100) END AS shown
FROM summary
