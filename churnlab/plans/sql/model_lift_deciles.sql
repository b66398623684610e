WITH rated AS (
    SELECT * FROM score_log WHERE probability BETWEEN 0 AND 1 AND churned IN (0, 1)
), placed AS (
    SELECT *,
           1 + 10 * (rank() OVER (PARTITION BY model_name ORDER BY probability DESC) - 1)
               // count(*) OVER (PARTITION BY model_name) AS decile,
           avg(churned) OVER (PARTITION BY model_name) AS overall_rate,
           sum(churned) OVER (PARTITION BY model_name) AS all_churned,
           sum(churned) OVER (PARTITION BY model_name ORDER BY probability DESC) AS found
    FROM rated
)
SELECT model_name, decile::INT AS decile, count(*) AS n, sum(churned)::BIGINT AS n_churned,
       min(probability) AS min_probability, avg(churned) / nullif(max(overall_rate), 0) AS lift,
       max(found) / nullif(max(all_churned), 0) AS captured
FROM placed
GROUP BY model_name, decile
