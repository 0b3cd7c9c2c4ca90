-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
SELECT process_month, CAST(process_month // 100 AS VARCHAR) AS year,
  lpad(CAST(process_month % 100 AS VARCHAR), 2, '0') AS month
FROM (SELECT DISTINCT process_month FROM transaction_data) m
