-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
SELECT entry_id, transaction_id, policy_number, process_number, process_month, transaction_type, transaction_nature, payment_method, is_capital, customer_type, company_id, company_version, branch_id, branch_version, contract_number, contract_year, original_company_id, original_company_version, original_branch_id, original_branch_version, original_contract_number, original_contract_year, country_id, customer_id, product_id, product_number, product_year, category_id, subcategory_id, currency_id, claim_number, partner_id, account_id, account_version, balance_currency_id, amount_tech, amount_balance, extracted_at FROM (
    SELECT *, CAST(timezone('UTC', extracted_at) AS DATE) AS batch_day, MAX(CAST(timezone('UTC', extracted_at) AS DATE)) OVER (PARTITION BY process_month) AS last_day
    FROM transaction_data
  ) b WHERE batch_day = last_day
