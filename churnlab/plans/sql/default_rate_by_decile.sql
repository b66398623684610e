WITH cells AS (
    SELECT 'card_holders' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (card_id))::DOUBLE FROM card_holders WHERE defaulted IN (0, 1))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (defaulted))))
    UNION ALL
    SELECT 'loans', *
    FROM (SELECT COLUMNS(* EXCLUDE (loan_id))::DOUBLE FROM loans WHERE defaulted IN (0, 1))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (defaulted))))
), sorted AS (
    SELECT table_name, column_name, list(value ORDER BY value) AS ascending
    FROM cells
    WHERE isfinite(value)
    GROUP BY ALL
), cuts AS (
    SELECT table_name, column_name,
           [ascending[(tenth * len(ascending) + 9) // 10] FOR tenth IN range(1, 10)] AS edges
    FROM sorted
), binned AS (
    SELECT *,
           if(isfinite(value), coalesce(len([e FOR e IN edges IF e < value]), 0), -1)::INT AS bin
    FROM cells LEFT JOIN cuts USING (table_name, column_name)
), counts AS (
    SELECT table_name, column_name, bin, if(bin >= 0, edges[bin + 1], NULL) AS upper_edge,
           count(*) AS n, sum(defaulted) AS bad, sum(1 - defaulted) AS good
    FROM binned
    GROUP BY ALL
), shares AS (
    SELECT *, (good + 0.5) / sum(good + 0.5) OVER feature AS p,
           (bad + 0.5) / sum(bad + 0.5) OVER feature AS q
    FROM counts
    WINDOW feature AS (PARTITION BY table_name, column_name)
)
SELECT table_name, column_name, bin, upper_edge, n, bad / n AS default_rate,
       (q - p) * ln(q / p) AS information
FROM shares
