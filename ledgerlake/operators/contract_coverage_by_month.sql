-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH conv AS (SELECT t.*, a.account_code, c.exchange_rate AS current_rate, p.exchange_rate AS prior_rate,
    CASE WHEN a.account_code IN (1706, 2125, 3410) THEN t.amount_balance * p.exchange_rate
         WHEN a.account_code IN (5201, 5207, 5209) THEN t.amount_balance
         ELSE t.amount_balance * c.exchange_rate END AS amount_national
  FROM transaction_data t
  JOIN account_info a ON a.account_id = t.account_id AND a.account_version = t.account_version
   AND a.account_code IN (1602, 1604, 1701, 1703, 1706, 1710, 2121, 2125, 3410, 5102, 5104, 5108, 5111, 5201, 5207, 5209, 5301, 5310, 5311, 5312, 5402, 5404, 6102, 6104, 6108, 6111, 6302, 6304, 6402, 6404, 6414, 6415, 6416, 6417)
  JOIN exchange_rates c ON c.rate_month = t.process_month AND c.currency_id = t.balance_currency_id
  JOIN exchange_rates p ON p.currency_id = t.balance_currency_id
   AND p.rate_month = CAST(strftime(make_date(t.process_month // 100, t.process_month % 100, 1) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)),
summary AS (SELECT account_code, transaction_type, payment_method, is_capital, transaction_id, policy_number,
    process_month, transaction_nature, customer_type, process_number,
    company_id, company_version, branch_id, branch_version, contract_number, contract_year,
    country_id, transaction_customer_id, product_id, product_number, product_year, category_id,
    subcategory_id, currency_id, claim_number, partner_id,
    CAST(SUM(amount_tech) AS DECIMAL(28,2)) AS amount_tech,
    CAST(SUM(amount_national) AS DECIMAL(38,8)) AS amount_national
  FROM (
    SELECT account_code, transaction_type, payment_method, is_capital, transaction_id, policy_number,
      process_month, transaction_nature, customer_type, process_number,
      CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN company_id ELSE original_company_id END AS company_id,
  CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN company_version ELSE original_company_version END AS company_version,
  CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN branch_id ELSE original_branch_id END AS branch_id,
  CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN branch_version ELSE original_branch_version END AS branch_version,
  CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN contract_number ELSE original_contract_number END AS contract_number,
  CASE WHEN transaction_nature IN ('IN', 'EX', 'OT') THEN contract_year ELSE original_contract_year END AS contract_year,
      country_id, trim(customer_id, ' ') AS transaction_customer_id, product_id, product_number,
      product_year, category_id, subcategory_id, currency_id, claim_number, partner_id,
      amount_tech, amount_national
    FROM conv WHERE process_month <= 202201 OR account_code IN (2125, 3410, 5201, 5207, 5209) OR (account_code = 1706 AND transaction_type = 6)
  ) e
  GROUP BY ALL),
dim AS (SELECT 1 AS customer_type, c.company_id, c.company_version, c.branch_id, c.branch_version,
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
   AND s.branch_version = p.branch_version AND s.contract_number = p.contract_number AND s.contract_year = p.contract_year),
fact AS (SELECT s.*, d.customer_type AS contract_type, d.start_date, d.end_date
  FROM summary s LEFT JOIN dim d
    ON s.company_id = d.company_id AND s.company_version = d.company_version AND s.branch_id = d.branch_id
   AND s.branch_version = d.branch_version AND s.contract_number = d.contract_number AND s.contract_year = d.contract_year)
SELECT process_month, COUNT(*) AS fact_rows, COUNT(*) FILTER (WHERE contract_type IS NULL) AS unmatched_rows,
  CAST(SUM(amount_national) FILTER (WHERE contract_type IS NULL) AS DECIMAL(38,8)) AS unmatched_national,
  CAST(SUM(amount_national) FILTER (WHERE contract_type IS NOT NULL) AS DECIMAL(38,8)) AS matched_national
FROM fact GROUP BY process_month
