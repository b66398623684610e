SELECT 'bank_customers' AS table_name,
       unnest(['rows', 'repeated_rows', 'repeated_keys', 'rows_with_null', 'no_account'])
           AS check_name,
       unnest([
           count(*),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_customers)),
           count(*) - count(DISTINCT customer_id),
           count(*) - (
               SELECT count(*) FROM bank_customers WHERE COLUMNS(*) IS NOT NULL
           ),
           (SELECT count(*) FROM bank_customers ANTI JOIN bank_accounts USING (customer_id))
       ]) AS n
FROM bank_customers
UNION ALL
SELECT 'bank_accounts' AS table_name,
       unnest(['rows', 'repeated_rows', 'repeated_keys', 'rows_with_null', 'orphans'])
           AS check_name,
       unnest([
           count(*),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_accounts)),
           count(*) - count(DISTINCT account_id),
           count(*) - (
               SELECT count(*) FROM bank_accounts WHERE COLUMNS(*) IS NOT NULL
           ),
           (SELECT count(*) FROM bank_accounts ANTI JOIN bank_customers USING (customer_id))
       ]) AS n
FROM bank_accounts
UNION ALL
SELECT 'bank_transactions' AS table_name,
       unnest(['rows', 'repeated_rows', 'repeated_keys', 'rows_with_null', 'orphans'])
           AS check_name,
       unnest([
           count(*),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_transactions)),
           count(*) - count(DISTINCT transaction_id),
           count(*) - (
               SELECT count(*) FROM bank_transactions WHERE COLUMNS(* EXCLUDE (memo)) IS NOT NULL
           ),
           (SELECT count(*) FROM bank_transactions ANTI JOIN bank_accounts USING (account_id))
       ]) AS n
FROM bank_transactions
UNION ALL
SELECT 'bank_products' AS table_name,
       unnest(['rows', 'repeated_rows', 'repeated_keys', 'rows_with_null', 'orphans'])
           AS check_name,
       unnest([
           count(*),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_products)),
           count(*) - count(DISTINCT customer_id),
           count(*) - (
               SELECT count(*) FROM bank_products WHERE COLUMNS(*) IS NOT NULL
           ),
           (SELECT count(*) FROM bank_products ANTI JOIN bank_customers USING (customer_id))
       ]) AS n
FROM bank_products
