WITH latest AS (
    SELECT * FROM score_log
    WHERE probability BETWEEN 0 AND 1
    QUALIFY 1 = row_number() OVER (
        PARTITION BY model_name, customer_id ORDER BY prediction_timestamp DESC, probability DESC
    )
), listed AS (
    SELECT model_name,
           row_number() OVER (PARTITION BY model_name ORDER BY probability DESC, customer_id)::INT
               AS place,
           customer_id, probability, prediction_timestamp AS scored_at
    FROM latest
    QUALIFY place <= 100
)
SELECT listed.*, count(account_id) AS n_accounts,
       max(balance) FILTER (isfinite(balance)) AS largest_balance
FROM listed LEFT JOIN bank_accounts USING (customer_id)
GROUP BY ALL
