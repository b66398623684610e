WITH contacts AS (
    SELECT customer_id, max(last_contact_date) AS last_contact FROM bank_customers GROUP BY ALL
), judged AS (
    SELECT score_log.*, last_contact,
           CASE WHEN churned IS NOT NULL THEN 'known'
                WHEN prediction_timestamp::DATE >= DATE '2024-02-29' THEN 'too_recent'
                WHEN contacts.customer_id IS NULL THEN 'no_customer'
                ELSE 'filled' END AS status
    FROM score_log
    LEFT JOIN contacts ON contacts.customer_id = score_log.customer_id
)
SELECT * EXCLUDE (last_contact)
         REPLACE (if(status = 'filled', if(last_contact < DATE '2024-02-29', 1, 0), churned) AS churned)
FROM judged
