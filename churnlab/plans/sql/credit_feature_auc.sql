-- The area is the Mann-Whitney statistic, from the mid-ranks of the defaulted rows.
WITH cells AS (
    SELECT 'card_holders' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (card_id))::DOUBLE FROM card_holders WHERE defaulted IN (0, 1))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (defaulted))))
    UNION ALL
    SELECT 'loans', *
    FROM (SELECT COLUMNS(* EXCLUDE (loan_id))::DOUBLE FROM loans WHERE defaulted IN (0, 1))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (defaulted))))
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY table_name, column_name ORDER BY value)
               + (count(*) OVER (PARTITION BY table_name, column_name, value) - 1) / 2
               AS mid_rank
    FROM cells
    WHERE isfinite(value)
)
SELECT table_name, column_name,
       count(*) FILTER (defaulted = 1) AS n_defaulted, count(*) FILTER (defaulted = 0) AS n_repaid,
       (sum(mid_rank * defaulted) - n_defaulted * (n_defaulted + 1) / 2)
           / nullif(n_defaulted * n_repaid, 0) AS auc
FROM ranked
GROUP BY table_name, column_name
