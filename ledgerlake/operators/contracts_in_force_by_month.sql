-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH months AS (
  SELECT CAST(strftime(d, '%Y%m') AS INTEGER) AS process_month, CAST(d AS DATE) AS first_day, last_day(d) AS last_day
  FROM (SELECT unnest(generate_series(strptime(min(process_month)::VARCHAR, '%Y%m'), strptime(max(process_month)::VARCHAR, '%Y%m'),
                                      INTERVAL 1 MONTH)) AS d FROM transaction_data) s),
terms AS (SELECT 1 AS contract_type, company_id, company_version, branch_id, branch_version, contract_number, contract_year, start_date, end_date FROM contract_data
  UNION ALL SELECT 2, company_id, company_version, branch_id, branch_version, contract_number, contract_year, start_date, end_date FROM special_contract_data),
in_force AS (SELECT DISTINCT process_month, contract_type, company_id, company_version, branch_id, branch_version, contract_number, contract_year FROM terms JOIN months
    ON start_date <= last_day AND COALESCE(end_date, DATE '9999-12-31') >= first_day AND COALESCE(end_date, DATE '9999-12-31') >= start_date),
entries AS (SELECT DISTINCT process_month, TRUE AS active,
    CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN company_id ELSE original_company_id END AS company_id,
    CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN company_version ELSE original_company_version END AS company_version,
    CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN branch_id ELSE original_branch_id END AS branch_id,
    CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN branch_version ELSE original_branch_version END AS branch_version,
    CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN contract_number ELSE original_contract_number END AS contract_number,
    CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN contract_year ELSE original_contract_year END AS contract_year
  FROM transaction_data)
SELECT process_month, contract_type, count(contract_number) AS in_force, count(active) AS with_entries
FROM (SELECT process_month, unnest([1, 2]) AS contract_type FROM months) m
LEFT JOIN in_force USING (process_month, contract_type) LEFT JOIN entries USING (process_month, company_id, company_version, branch_id, branch_version, contract_number, contract_year)
GROUP BY ALL
