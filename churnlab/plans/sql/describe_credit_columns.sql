WITH names AS (
    SELECT 'card_holders' AS table_name, unnest([
        'x6', 'x7', 'x8', 'x9', 'fico_range_low', 'dti', 'pub_rec', 'total_acc', 'defaulted'
    ]) AS column_name
    UNION ALL
    SELECT 'loans', unnest([
        'credit_score', 'income', 'employment_years', 'debt_ratio', 'loan_amount', 'defaulted'
    ])
), raw_cells AS (
    SELECT 'card_holders' AS table_name, *
    FROM (SELECT card_id AS id, COLUMNS(* EXCLUDE (card_id))::DOUBLE FROM card_holders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL
    SELECT 'loans', *
    FROM (SELECT loan_id AS id, COLUMNS(* EXCLUDE (loan_id))::DOUBLE FROM loans)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), cells AS (
    SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM raw_cells
)
SELECT table_name, column_name, count(value) AS n, count(id) - count(value) AS n_missing,
       avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, max(value) AS max_value
FROM names LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
