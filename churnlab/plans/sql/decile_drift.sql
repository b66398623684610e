WITH pooled AS (
    SELECT *, false AS is_current FROM customer_history
    UNION ALL BY NAME
    SELECT *, true AS is_current FROM new_customers
), cells AS (
    FROM (
        SELECT is_current, age::DOUBLE AS age, balance,
               transaction_count::DOUBLE AS transaction_count, total_withdrawals, total_deposits
        FROM pooled
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_current))))
), sorted AS (
    SELECT column_name, list(value ORDER BY value) AS ascending
    FROM cells
    WHERE NOT is_current AND isfinite(value)
    GROUP BY column_name
), cuts AS (
    SELECT column_name,
           [ascending[(tenth * len(ascending) + 9) // 10] FOR tenth IN range(1, 10)] AS edges
    FROM sorted
), binned AS (
    SELECT *,
           if(isfinite(value), coalesce(len([e FOR e IN edges IF e < value]), 0), -1)::INT AS bin
    FROM cells LEFT JOIN cuts USING (column_name)
), counts AS (
    SELECT column_name, bin, if(bin >= 0, edges[bin + 1], NULL) AS upper_edge,
           count(*) FILTER (NOT is_current) AS r, count(*) FILTER (is_current) AS c
    FROM binned
    GROUP BY ALL
), shares AS (
    SELECT *, (r + 0.5::DOUBLE) / sum(r + 0.5::DOUBLE) OVER (PARTITION BY column_name) AS p,
           (c + 0.5::DOUBLE) / sum(c + 0.5::DOUBLE) OVER (PARTITION BY column_name) AS q
    FROM counts
)
SELECT column_name, bin, upper_edge, r AS n_reference, c AS n_current,
       (q - p) * ln(q / p) AS psi_part
FROM shares
