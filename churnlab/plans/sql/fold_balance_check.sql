WITH assigned AS (
    SELECT customer_id, churned, coalesce(job, 'unknown') AS job,
           if(('0x' || substr(md5(customer_id::VARCHAR), 1, 8))::BIGINT % 100 >= 80, 'test',
              'fold' || (('0x' || substr(md5(customer_id::VARCHAR), 9, 8))::BIGINT % 3)) AS subset
    FROM customer_history
    WHERE churned IN (0, 1)
), fold_jobs AS (
    SELECT DISTINCT subset, job FROM assigned WHERE subset <> 'test'
), judged AS (
    SELECT *, NOT EXISTS (
        FROM fold_jobs WHERE fold_jobs.job = assigned.job AND fold_jobs.subset <> assigned.subset
    ) AS unseen
    FROM assigned
)
SELECT subset, count(churned) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       count(*) FILTER (churned = 1) AS n_churned, avg(churned) AS churn_rate,
       count(DISTINCT churned) = 2 AS both_classes, count(*) FILTER (unseen) AS n_unseen_job
FROM (VALUES ('test'), ('fold0'), ('fold1'), ('fold2')) AS subsets(subset)
LEFT JOIN judged USING (subset)
GROUP BY subset
