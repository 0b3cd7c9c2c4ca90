-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH d AS (SELECT DISTINCT entry_id, extracted_at, amount_balance, process_month FROM transaction_data),
b AS (SELECT entry_id, MIN(extracted_at) AS first_at, MAX(extracted_at) AS last_at FROM d GROUP BY entry_id)
SELECT b.entry_id, f.process_month, b.first_at AS first_extracted_at, b.last_at AS last_extracted_at,
  f.amount_balance AS first_balance, l.amount_balance AS last_balance
FROM b JOIN d f ON f.entry_id = b.entry_id AND f.extracted_at = b.first_at
JOIN d l ON l.entry_id = b.entry_id AND l.extracted_at = b.last_at
WHERE b.first_at <> b.last_at AND f.amount_balance IS DISTINCT FROM l.amount_balance
