-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH typed AS (
SELECT
  CASE WHEN regexp_full_match(regexp_replace(Claim_Number, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Claim_Number, '^\s+|\s+$', '', 'g') AS BIGINT) END AS Claim_Number,
  CASE WHEN regexp_full_match(regexp_replace(Policy_Number, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Policy_Number, '^\s+|\s+$', '', 'g') AS BIGINT) END AS Policy_Number,
  CASE WHEN regexp_full_match(regexp_replace(Process_Month, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Process_Month, '^\s+|\s+$', '', 'g') AS INTEGER) END AS Process_Month,
  CASE WHEN regexp_full_match(regexp_replace(Payment_Date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(Payment_Date, '^\s+|\s+$', '', 'g') AS DATE) END AS Payment_Date,
  CASE WHEN regexp_full_match(regexp_replace(Paid_Amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(Paid_Amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS Paid_Amount,
  CASE WHEN regexp_full_match(regexp_replace(Qty, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Qty, '^\s+|\s+$', '', 'g') AS INTEGER) END AS Qty,
  CASE WHEN regexp_full_match(regexp_replace(Currency_ID, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Currency_ID, '^\s+|\s+$', '', 'g') AS INTEGER) END AS Currency_ID,
  CASE WHEN lower(regexp_replace(Is_Capital, '^\s+|\s+$', '', 'g')) IN ('true', 't', 'yes', 'y', '1') THEN true WHEN lower(regexp_replace(Is_Capital, '^\s+|\s+$', '', 'g')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS Is_Capital,
  Payment_Status AS Payment_Status,
  Handler_Note AS Handler_Note,
  Legacy_Ref, Audit_Flag
FROM proc_claim_payments
)
SELECT Process_Month, upper(trim(Payment_Status, ' ')) AS payment_status, COUNT(*) AS payments,
  COUNT(DISTINCT Claim_Number) AS claims, CAST(SUM(Paid_Amount) AS DECIMAL(28,2)) AS paid_total,
  COUNT(*) FILTER (WHERE Paid_Amount IS NULL) AS unreadable_amounts
FROM typed GROUP BY 1, 2
