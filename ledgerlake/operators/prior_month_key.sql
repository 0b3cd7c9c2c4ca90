-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
SELECT process_month,
  CAST(strftime(make_date(process_month // 100, process_month % 100, 1) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS prior_month
FROM (SELECT DISTINCT process_month FROM transaction_data) m
