WITH scores AS (
    SELECT * FROM score_log WHERE probability BETWEEN 0 AND 1
), runs AS (
    SELECT model_name, batch_id, count(*) AS n, avg((prediction = 1)::INT) AS predicted_rate,
           lag(batch_id) OVER (PARTITION BY model_name ORDER BY min(prediction_timestamp), batch_id)
               AS previous_batch_id
    FROM scores
    GROUP BY model_name, batch_id
), paired AS (
    SELECT runs.model_name, runs.batch_id, probability,
           scores.batch_id = runs.batch_id AS is_current
    FROM runs JOIN scores USING (model_name)
    WHERE scores.batch_id IN (runs.batch_id, previous_batch_id)
), steps AS (
    SELECT model_name, batch_id,
           count(*) FILTER (NOT is_current) OVER (run ORDER BY probability) AS r,
           count(*) FILTER (is_current) OVER (run ORDER BY probability) AS c,
           count(*) FILTER (NOT is_current) OVER run AS n_previous,
           count(*) FILTER (is_current) OVER run AS n_current
    FROM paired
    WINDOW run AS (PARTITION BY model_name, batch_id)
), gaps AS (
    SELECT model_name, batch_id,
           max(abs(r * n_current - c * n_previous) / nullif(n_previous * n_current, 0)) AS ks
    FROM steps
    GROUP BY ALL
)
SELECT *, ks > 0.1 AS drifted FROM runs JOIN gaps USING (model_name, batch_id)
