-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH c AS (
  SELECT 'transaction_data' AS table_name, COUNT(*) AS rows, 1 AS min_rows, CAST(NULL AS BIGINT) AS max_rows FROM transaction_data UNION ALL SELECT 'contract_data' AS table_name, COUNT(*) AS rows, 1 AS min_rows, CAST(NULL AS BIGINT) AS max_rows FROM contract_data UNION ALL SELECT 'special_contract_data' AS table_name, COUNT(*) AS rows, 1 AS min_rows, CAST(NULL AS BIGINT) AS max_rows FROM special_contract_data UNION ALL SELECT 'partner_info' AS table_name, COUNT(*) AS rows, 1 AS min_rows, CAST(NULL AS BIGINT) AS max_rows FROM partner_info UNION ALL SELECT 'account_info' AS table_name, COUNT(*) AS rows, 1 AS min_rows, CAST(NULL AS BIGINT) AS max_rows FROM account_info UNION ALL SELECT 'exchange_rates' AS table_name, COUNT(*) AS rows, 1 AS min_rows, CAST(NULL AS BIGINT) AS max_rows FROM exchange_rates UNION ALL SELECT 'product_info' AS table_name, COUNT(*) AS rows, 1 AS min_rows, CAST(NULL AS BIGINT) AS max_rows FROM product_info
  UNION ALL SELECT 'stage.transaction_data', COUNT(*), COUNT(*), COUNT(*) FROM transaction_data
)
SELECT table_name, rows, CAST(min_rows AS BIGINT) AS min_rows, CAST(max_rows AS BIGINT) AS max_rows,
  rows >= min_rows AND (max_rows IS NULL OR rows <= max_rows) AS passed FROM c
