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
   AND p.rate_month = CAST(strftime(make_date(t.process_month // 100, t.process_month % 100, 1) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER))
SELECT entry_id, extracted_at, process_month, transaction_type, account_code, balance_currency_id,
  current_rate, prior_rate, amount_balance, CAST(amount_national AS DECIMAL(31,8)) AS amount_national
FROM conv
