WITH rated AS (
    SELECT * FROM score_log WHERE probability BETWEEN 0 AND 1 AND churned IN (0, 1)
), judged AS (
    SELECT *, probability > threshold_pct::DOUBLE / 100 AS flagged
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM rated)
), counts AS (
    SELECT model_name, threshold_pct,
           count(*) FILTER (flagged AND churned = 1) AS tp,
           count(*) FILTER (flagged AND churned = 0) AS fp,
           count(*) FILTER (NOT flagged AND churned = 1) AS fn,
           count(*) FILTER (NOT flagged AND churned = 0) AS tn
    FROM judged
    GROUP BY ALL
)
SELECT *, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr,
       tp / nullif(tp + fp, 0) AS ppv
FROM counts
