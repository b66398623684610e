WITH cases AS (
    SELECT model_name, customer_id, (prediction_timestamp AT TIME ZONE 'UTC')::DATE AS day,
           bool_or(prediction = 1) AS flagged,
           max(probability) FILTER (isfinite(probability)) AS score
    FROM score_log
    GROUP BY ALL
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_cases,
       count(*) FILTER (a.flagged AND b.flagged) AS n_both,
       count(*) FILTER (a.flagged AND NOT b.flagged) AS n_only_a,
       count(*) FILTER (b.flagged AND NOT a.flagged) AS n_only_b,
       avg((a.flagged = b.flagged)::INT) AS agreement, avg(abs(a.score - b.score)) AS mean_gap
FROM cases a JOIN cases b USING (customer_id, day)
WHERE a.model_name < b.model_name
GROUP BY ALL
