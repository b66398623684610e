WITH states AS (
    SELECT customer_id, extract_date,
           CASE WHEN bool_or(churned = 1) THEN 'churned'
                WHEN bool_or(churned = 0) THEN 'active'
                ELSE 'unlabelled' END AS state
    FROM customer_history
    GROUP BY customer_id, extract_date
), steps AS (
    SELECT extract_date AS from_date, lead(extract_date) OVER (ORDER BY extract_date) AS to_date
    FROM (SELECT DISTINCT extract_date FROM customer_history)
    QUALIFY to_date IS NOT NULL
), counts AS (
    SELECT from_date, to_date, coalesce(origin.state, 'absent') AS from_state,
           coalesce(destination.state, 'absent') AS to_state, count(*) AS n_customers
    FROM (FROM steps JOIN states ON extract_date = from_date) origin
    FULL JOIN (FROM steps JOIN states ON extract_date = to_date) destination
    USING (customer_id, from_date, to_date)
    GROUP BY ALL
)
SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY from_date, from_state) AS share
FROM counts
