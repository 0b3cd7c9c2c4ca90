-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH t AS (
  SELECT t.process_month, t.balance_currency_id, t.amount_balance,
    EXISTS (SELECT 1 FROM exchange_rates r WHERE r.rate_month = t.process_month AND r.currency_id = t.balance_currency_id) AS has_current,
    EXISTS (SELECT 1 FROM exchange_rates r WHERE r.rate_month = CAST(strftime(make_date(t.process_month // 100, t.process_month % 100, 1) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AND r.currency_id = t.balance_currency_id) AS has_prior
  FROM transaction_data t
  WHERE EXISTS (SELECT 1 FROM account_info a WHERE a.account_id = t.account_id AND a.account_version = t.account_version
                AND a.account_code IN (1602, 1604, 1701, 1703, 1706, 1710, 2121, 2125, 3410, 5102, 5104, 5108, 5111, 5201, 5207, 5209, 5301, 5310, 5311, 5312, 5402, 5404, 6102, 6104, 6108, 6111, 6302, 6304, 6402, 6404, 6414, 6415, 6416, 6417))
)
SELECT process_month, balance_currency_id, bool_or(has_current) AS has_current, bool_or(has_prior) AS has_prior,
  COUNT(*) AS entries, CAST(SUM(amount_balance) AS DECIMAL(28,2)) AS amount_balance_lost
FROM t WHERE NOT has_current OR NOT has_prior
GROUP BY process_month, balance_currency_id
