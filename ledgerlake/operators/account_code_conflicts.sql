-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
SELECT account_id, account_version, COUNT(*) AS rows,
  COALESCE(list_sort(list_distinct(list(account_code) FILTER (WHERE account_code IS NOT NULL))), []) AS codes,
  COALESCE(len(list_distinct(list(account_code) FILTER (WHERE account_code IS NOT NULL))) > 1, false) AS conflicting
FROM account_info GROUP BY account_id, account_version HAVING COUNT(*) > 1
