-- DuckDB statement of what the job of this name returns, over the view batch_facts: the fact of every batch (delivery_day).
WITH loads AS (SELECT process_month, delivery_day AS load_day, lag(delivery_day) OVER (PARTITION BY process_month ORDER BY delivery_day) AS previous_load_day
  FROM (SELECT DISTINCT process_month, delivery_day FROM batch_facts) d),
totals AS (SELECT process_month, delivery_day, company_id, company_version, branch_id, branch_version, contract_number, contract_year, count(*) AS n, sum(amount_tech) AS tech, sum(amount_national) AS nat FROM batch_facts GROUP BY ALL),
a AS (SELECT l.*, t.* EXCLUDE (process_month, delivery_day) FROM loads l JOIN totals t ON t.process_month = l.process_month AND t.delivery_day = l.load_day WHERE previous_load_day IS NOT NULL),
b AS (SELECT l.*, t.* EXCLUDE (process_month, delivery_day) FROM loads l JOIN totals t ON t.process_month = l.process_month AND t.delivery_day = l.previous_load_day)
SELECT process_month, load_day, previous_load_day, company_id, company_version, branch_id, branch_version, contract_number, contract_year, COALESCE(b.n, 0) AS rows_before, COALESCE(a.n, 0) AS rows_after,
  b.tech AS amount_tech_before, a.tech AS amount_tech_after, b.nat AS amount_national_before, a.nat AS amount_national_after
FROM a FULL JOIN b USING (process_month, load_day, previous_load_day, company_id, company_version, branch_id, branch_version, contract_number, contract_year)
WHERE a.n IS DISTINCT FROM b.n OR a.tech IS DISTINCT FROM b.tech OR a.nat IS DISTINCT FROM b.nat
