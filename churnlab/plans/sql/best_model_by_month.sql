WITH rated AS (
    SELECT *, date_trunc('month', prediction_timestamp AT TIME ZONE 'UTC')::DATE AS month_start
    FROM score_log
    WHERE probability BETWEEN 0 AND 1 AND churned IN (0, 1)
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY month_start, model_name ORDER BY probability)
               + (count(*) OVER (PARTITION BY month_start, model_name, probability) - 1) / 2
               AS mid_rank
    FROM rated
), areas AS (
    SELECT month_start, model_name,
           count(*) FILTER (churned = 1) AS n_churned, count(*) FILTER (churned = 0) AS n_retained,
           (sum(mid_rank * churned) - n_churned * (n_churned + 1) / 2)
               / nullif(n_churned * n_retained, 0) AS auc
    FROM ranked
    GROUP BY month_start, model_name
), months AS (
    SELECT month_start, list(model_name ORDER BY auc DESC, model_name) AS names,
           list(auc ORDER BY auc DESC) AS figures
    FROM areas
    WHERE auc IS NOT NULL
    GROUP BY month_start
)
SELECT month_start, len(names)::INT AS n_models, names[1] AS best_model, figures[1] AS best_auc,
       names[2] AS runner_up, figures[2] AS runner_up_auc,
       coalesce(names[1] <> lag(names[1]) OVER (ORDER BY month_start), false) AS changed
FROM months
