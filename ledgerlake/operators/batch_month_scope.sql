-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
SELECT CAST(timezone('UTC', extracted_at) AS DATE) AS batch_date, process_month, COUNT(*) AS rows
FROM transaction_data GROUP BY ALL
