-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH paid AS (
  SELECT TRY_CAST(trim(Claim_Number, ' ') AS BIGINT) AS claim_number, TRY_CAST(trim(Currency_ID, ' ') AS INTEGER) AS currency_id,
    CASE WHEN regexp_full_match(trim(Paid_Amount, ' '), '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)([.][0-9]{1,2})?')
      THEN TRY_CAST(replace(trim(Paid_Amount, ' '), ',', '') AS DECIMAL(18,2)) END AS amount
  FROM proc_claim_payments WHERE upper(trim(Payment_Status, ' ')) = 'PAID'),
ledger AS (SELECT *, CAST(timezone('UTC', extracted_at) AS DATE) AS day FROM transaction_data
  QUALIFY day = max(day) OVER (PARTITION BY process_month)),
p AS (SELECT claim_number, currency_id, count(*) AS payments, sum(amount) AS paid_total FROM paid WHERE claim_number IS NOT NULL GROUP BY ALL),
l AS (SELECT claim_number, balance_currency_id AS currency_id, count(*) AS ledger_entries, sum(amount_balance) AS booked_total
  FROM ledger WHERE claim_number IS NOT NULL GROUP BY ALL)
SELECT COALESCE(p.claim_number, l.claim_number) AS claim_number, COALESCE(p.currency_id, l.currency_id) AS currency_id,
  COALESCE(payments, 0) AS payments, paid_total, COALESCE(ledger_entries, 0) AS ledger_entries, booked_total,
  CASE WHEN payments IS NULL THEN 'ledger' WHEN ledger_entries IS NULL THEN 'payments' ELSE 'both' END AS found_in
FROM p FULL JOIN l ON p.claim_number = l.claim_number AND p.currency_id IS NOT DISTINCT FROM l.currency_id
