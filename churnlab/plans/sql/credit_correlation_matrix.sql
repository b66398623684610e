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
), pairs AS (
    SELECT table_name, x.column_name AS column_x, y.column_name AS column_y
    FROM names x JOIN names y USING (table_name)
), figures AS (
    SELECT table_name, x.column_name AS column_x, y.column_name AS column_y, count(*) AS n,
           if(min(x.value) < max(x.value) AND min(y.value) < max(y.value),
              corr(x.value, y.value), NULL) AS correlation
    FROM cells x JOIN cells y USING (table_name, id)
    WHERE x.value IS NOT NULL AND y.value IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT table_name, column_x, column_y, coalesce(n, 0) AS n, correlation
FROM pairs LEFT JOIN figures USING (table_name, column_x, column_y)
