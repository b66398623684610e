WITH rated AS (
    SELECT * FROM score_log WHERE probability BETWEEN 0 AND 1 AND churned IN (0, 1)
)
SELECT model_name, least(floor(probability * 10), 9)::INT AS bin, count(*) AS n,
       avg(probability) AS mean_probability, avg(churned) AS churn_rate,
       avg((probability - churned) ^ 2) AS brier
FROM rated
GROUP BY ALL
