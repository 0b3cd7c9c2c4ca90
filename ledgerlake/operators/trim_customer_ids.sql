-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
SELECT entry_id, extracted_at, trim(customer_id, ' ') AS customer_id FROM transaction_data
