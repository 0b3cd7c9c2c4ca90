-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH f AS (
  SELECT t.entry_id, t.extracted_at,
    EXISTS (SELECT 1 FROM account_info a WHERE a.account_id = t.account_id AND a.account_version = t.account_version) AS known_account,
    EXISTS (SELECT 1 FROM exchange_rates r WHERE r.rate_month = t.process_month AND r.currency_id = t.balance_currency_id)
      AND EXISTS (SELECT 1 FROM exchange_rates r WHERE r.rate_month = CAST(strftime(make_date(t.process_month // 100, t.process_month % 100, 1) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AND r.currency_id = t.balance_currency_id) AS both_rates,
    COALESCE(t.transaction_nature IN ('IN', 'EX', 'OT', 'RE', 'CA'), false) AS known_nature,
    t.amount_tech IS NOT NULL AND t.amount_balance IS NOT NULL AS has_amounts
  FROM transaction_data t
)
SELECT 'known_account' AS rule, COUNT(*) FILTER (WHERE NOT known_account) AS violations, COUNT(*) AS rows FROM f
UNION ALL SELECT 'both_rates', COUNT(*) FILTER (WHERE NOT both_rates), COUNT(*) FROM f
UNION ALL SELECT 'known_nature', COUNT(*) FILTER (WHERE NOT known_nature), COUNT(*) FROM f
UNION ALL SELECT 'has_amounts', COUNT(*) FILTER (WHERE NOT has_amounts), COUNT(*) FROM f
