-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
SELECT entry_id, extracted_at, transaction_nature, CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN company_id ELSE original_company_id END AS company_id,
  CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN company_version ELSE original_company_version END AS company_version,
  CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN branch_id ELSE original_branch_id END AS branch_id,
  CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN branch_version ELSE original_branch_version END AS branch_version,
  CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN contract_number ELSE original_contract_number END AS contract_number,
  CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN contract_year ELSE original_contract_year END AS contract_year
FROM transaction_data
