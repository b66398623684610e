WITH dated AS (
    SELECT *, (prediction_timestamp AT TIME ZONE 'UTC')::DATE AS scoring_day FROM score_log
)
SELECT scoring_day, model_name, prediction, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY scoring_day, model_name) AS share,
       avg(age) AS avg_age, avg(balance) FILTER (isfinite(balance)) AS avg_balance,
       avg(probability) FILTER (isfinite(probability)) AS avg_probability
FROM dated
GROUP BY scoring_day, model_name, prediction
