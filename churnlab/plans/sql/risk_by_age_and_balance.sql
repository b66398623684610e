WITH kept AS (
    SELECT * FROM score_log
    QUALIFY 1 = row_number() OVER (
        PARTITION BY model_name, customer_id
        ORDER BY prediction_timestamp DESC, probability DESC NULLS LAST, prediction DESC,
                 age DESC NULLS LAST, balance DESC NULLS LAST
    )
)
SELECT model_name, (floor(age / 10) * 10)::BIGINT AS age_from,
       if(isfinite(balance), floor(balance / 1000) * 1000, NULL)::BIGINT AS balance_from,
       count(*) AS n_customers, count(*) FILTER (prediction = 1) AS n_predicted_churn,
       avg(probability) FILTER (isfinite(probability)) AS mean_probability
FROM kept
GROUP BY ALL
