-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH d AS (
  SELECT process_month, entry_id, CAST(timezone('UTC', extracted_at) AS DATE) AS day FROM transaction_data
),
m AS (SELECT process_month, MIN(day) AS first_delivery, MAX(day) AS last_delivery, COUNT(DISTINCT day) AS deliveries
      FROM d GROUP BY 1),
e AS (SELECT process_month, entry_id, MIN(day) AS first_day, COUNT(DISTINCT day) AS days FROM d GROUP BY 1, 2)
SELECT m.process_month, m.first_delivery, m.last_delivery, m.deliveries,
  COUNT(DISTINCT e.entry_id) FILTER (WHERE e.first_day > m.first_delivery) AS late_entries,
  COUNT(DISTINCT e.entry_id) FILTER (WHERE e.days > 1) AS redelivered_entries
FROM m JOIN e USING (process_month)
GROUP BY m.process_month, m.first_delivery, m.last_delivery, m.deliveries
