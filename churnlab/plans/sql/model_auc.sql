-- The area is the Mann-Whitney statistic, from the mid-ranks of the churned rows.
WITH rated AS (
    SELECT * FROM score_log WHERE probability BETWEEN 0 AND 1 AND churned IN (0, 1)
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY model_name ORDER BY probability)
               + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2
               AS mid_rank
    FROM rated
), areas AS (
    SELECT model_name,
           count(*) FILTER (churned = 1) AS n_churned, count(*) FILTER (churned = 0) AS n_retained,
           (sum(mid_rank * churned) - n_churned * (n_churned + 1) / 2)
               / nullif(n_churned * n_retained, 0) AS auc
    FROM ranked
    GROUP BY model_name
)
SELECT *,
       auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name) = 1
           AS is_best
FROM areas
