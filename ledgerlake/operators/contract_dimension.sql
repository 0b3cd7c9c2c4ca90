-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH dim AS (SELECT 1 AS customer_type, c.company_id, c.company_version, c.branch_id, c.branch_version,
    c.contract_number, c.contract_year, 0 AS offer_number, 0 AS territory_id, c.start_date, c.end_date,
    CAST(COALESCE(p.partner_id, 0) AS BIGINT) AS partner_id
  FROM contract_data c LEFT JOIN partner_info p
    ON c.company_id = p.company_id AND c.company_version = p.company_version AND c.branch_id = p.branch_id
   AND c.branch_version = p.branch_version AND c.contract_number = p.contract_number AND c.contract_year = p.contract_year
  UNION ALL
  SELECT 2, s.company_id, s.company_version, s.branch_id, s.branch_version,
    s.contract_number, s.contract_year, 0, 0, s.start_date, s.end_date,
    CAST(COALESCE(p.partner_id, 0) AS BIGINT)
  FROM special_contract_data s LEFT JOIN partner_info p
    ON s.company_id = p.company_id AND s.company_version = p.company_version AND s.branch_id = p.branch_id
   AND s.branch_version = p.branch_version AND s.contract_number = p.contract_number AND s.contract_year = p.contract_year)
SELECT * FROM dim
