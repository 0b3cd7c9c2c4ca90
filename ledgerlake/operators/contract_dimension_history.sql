-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH dim AS (
  SELECT c.load_date, 1 AS customer_type, company_id, company_version, branch_id, branch_version, contract_number, contract_year, 0 AS offer_number, 0 AS territory_id, start_date, end_date,
    COALESCE(partner_id, 0) AS partner_id
  FROM contract_snapshots c LEFT JOIN partner_snapshots p USING (load_date, company_id, company_version, branch_id, branch_version, contract_number, contract_year)
  UNION ALL
  SELECT s.load_date, 2, company_id, company_version, branch_id, branch_version, contract_number, contract_year, 0, 0, start_date, end_date, COALESCE(partner_id, 0)
  FROM special_contract_snapshots s LEFT JOIN partner_snapshots p USING (load_date, company_id, company_version, branch_id, branch_version, contract_number, contract_year)),
dates AS (SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS before FROM (SELECT DISTINCT load_date FROM dim) d),
state AS (SELECT load_date, company_id, company_version, branch_id, branch_version, contract_number, contract_year,
    list_sort(list(DISTINCT concat_ws('|', customer_type, COALESCE(start_date::VARCHAR, '-'), COALESCE(end_date::VARCHAR, '-'), partner_id))) AS terms
  FROM dim GROUP BY ALL)
SELECT dim.*, CASE WHEN b.terms IS NULL THEN 'new' WHEN b.terms = a.terms THEN 'same' ELSE 'changed' END AS change
FROM dim JOIN dates USING (load_date) JOIN state a USING (load_date, company_id, company_version, branch_id, branch_version, contract_number, contract_year)
LEFT JOIN (SELECT load_date AS before, company_id, company_version, branch_id, branch_version, contract_number, contract_year, terms FROM state) b USING (before, company_id, company_version, branch_id, branch_version, contract_number, contract_year)
