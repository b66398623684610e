WITH flagged AS (
    SELECT DISTINCT model_name, probability AS cutoff,
           sum(churned) OVER downwards AS tp, sum(1 - churned) OVER downwards AS fp,
           sum(churned) OVER model AS positives, sum(1 - churned) OVER model AS negatives
    FROM score_log
    WHERE probability BETWEEN 0 AND 1 AND churned IN (0, 1)
    WINDOW model AS (PARTITION BY model_name),
           downwards AS (PARTITION BY model_name ORDER BY probability DESC)
)
SELECT model_name, cutoff, (tp + fp)::BIGINT AS n_flagged,
       tp / positives AS tpr, fp / negatives AS fpr
FROM flagged
WHERE positives > 0 AND negatives > 0
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY tp * negatives - fp * positives DESC, cutoff DESC
) = 1
