-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
SELECT 'entry_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE entry_id IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE entry_id IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE entry_id IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'transaction_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE transaction_id IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE transaction_id IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE transaction_id IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'policy_number' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE policy_number IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE policy_number IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE policy_number IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'process_number' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE process_number IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE process_number IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE process_number IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'process_month' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE process_month IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE process_month IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE process_month IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'transaction_type' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE transaction_type IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE transaction_type IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE transaction_type IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'transaction_nature' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE transaction_nature IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE transaction_nature IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE transaction_nature IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'payment_method' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE payment_method IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE payment_method IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE payment_method IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'is_capital' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE is_capital IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE is_capital IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE is_capital IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'customer_type' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_type IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE customer_type IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE customer_type IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'company_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE company_id IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE company_id IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE company_id IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'company_version' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE company_version IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE company_version IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE company_version IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'branch_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE branch_id IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE branch_id IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE branch_id IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'branch_version' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE branch_version IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE branch_version IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE branch_version IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'contract_number' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE contract_number IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE contract_number IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE contract_number IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'contract_year' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE contract_year IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE contract_year IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE contract_year IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'original_company_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE original_company_id IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE original_company_id IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE original_company_id IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'original_company_version' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE original_company_version IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE original_company_version IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE original_company_version IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'original_branch_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE original_branch_id IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE original_branch_id IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE original_branch_id IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'original_branch_version' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE original_branch_version IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE original_branch_version IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE original_branch_version IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'original_contract_number' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE original_contract_number IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE original_contract_number IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE original_contract_number IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'original_contract_year' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE original_contract_year IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE original_contract_year IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE original_contract_year IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'country_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE country_id IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE country_id IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE country_id IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'customer_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'product_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_id IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'product_number' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_number IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE product_number IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE product_number IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'product_year' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_year IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE product_year IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE product_year IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'category_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE category_id IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE category_id IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE category_id IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'subcategory_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE subcategory_id IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE subcategory_id IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE subcategory_id IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'currency_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE currency_id IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE currency_id IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE currency_id IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'claim_number' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE claim_number IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE claim_number IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE claim_number IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'partner_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE partner_id IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE partner_id IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE partner_id IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'account_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE account_id IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE account_id IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE account_id IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'account_version' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE account_version IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE account_version IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE account_version IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'balance_currency_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE balance_currency_id IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE balance_currency_id IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE balance_currency_id IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'amount_tech' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE amount_tech IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE amount_tech IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE amount_tech IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
UNION ALL
SELECT 'amount_balance' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE amount_balance IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE amount_balance IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(0.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE amount_balance IS NULL) AS DOUBLE) / COUNT(*) <= 0.0 AS passed FROM transaction_data
UNION ALL
SELECT 'extracted_at' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE extracted_at IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE extracted_at IS NULL) AS DOUBLE) / COUNT(*) AS null_share, CAST(1.0 AS DOUBLE) AS max_share, CAST(COUNT(*) FILTER (WHERE extracted_at IS NULL) AS DOUBLE) / COUNT(*) <= 1.0 AS passed FROM transaction_data
