-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH texts AS (SELECT *, nullif(trim(Claim_Number, ' '), '') AS Claim_Number_, nullif(trim(Policy_Number, ' '), '') AS Policy_Number_, nullif(trim(Process_Month, ' '), '') AS Process_Month_, nullif(trim(Payment_Date, ' '), '') AS Payment_Date_, nullif(trim(Paid_Amount, ' '), '') AS Paid_Amount_, nullif(trim(Qty, ' '), '') AS Qty_, nullif(trim(Currency_ID, ' '), '') AS Currency_ID_, nullif(trim(Is_Capital, ' '), '') AS Is_Capital_, nullif(trim(Payment_Status, ' '), '') AS Payment_Status_
  FROM proc_claim_payments),
typed AS (SELECT CASE WHEN regexp_full_match(Claim_Number_, '[+-]?[0-9]+') THEN TRY_CAST(Claim_Number_ AS BIGINT) END AS Claim_Number,
  CASE WHEN regexp_full_match(Policy_Number_, '[+-]?[0-9]+') THEN TRY_CAST(Policy_Number_ AS BIGINT) END AS Policy_Number,
  CASE WHEN regexp_full_match(Process_Month_, '[0-9]{4}(0[1-9]|1[0-2])') THEN CAST(Process_Month_ AS INTEGER) END AS Process_Month,
  TRY_CAST(CASE WHEN regexp_full_match(Payment_Date_, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN Payment_Date_
    WHEN regexp_full_match(Payment_Date_, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN regexp_replace(Payment_Date_, '(..)/(..)/(....)', '\3-\2-\1')
    WHEN regexp_full_match(Payment_Date_, '[0-9]{8}') THEN regexp_replace(Payment_Date_, '(....)(..)(..)', '\1-\2-\3') END AS DATE) AS Payment_Date,
  CASE WHEN regexp_full_match(Paid_Amount_, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)([.][0-9]{1,2})?')
    THEN TRY_CAST(replace(Paid_Amount_, ',', '') AS DECIMAL(18,2)) END AS Paid_Amount,
  CASE WHEN regexp_full_match(Qty_, '[+-]?[0-9]+') THEN TRY_CAST(Qty_ AS INTEGER) END AS Qty,
  CASE WHEN regexp_full_match(Currency_ID_, '[+-]?[0-9]+') THEN TRY_CAST(Currency_ID_ AS INTEGER) END AS Currency_ID,
  CASE WHEN lower(Is_Capital_) IN ('true', '1', 'y') THEN TRUE WHEN lower(Is_Capital_) IN ('false', '0', 'n') THEN FALSE END AS Is_Capital,
  upper(Payment_Status_) AS Payment_Status, Handler_Note, Legacy_Ref, Audit_Flag, COLUMNS('.*_$')
  FROM texts)
SELECT COLUMNS('.*[^_]$'), list_filter([CASE WHEN Claim_Number_ IS NOT NULL AND Claim_Number IS NULL THEN 'Claim_Number' END, CASE WHEN Policy_Number_ IS NOT NULL AND Policy_Number IS NULL THEN 'Policy_Number' END, CASE WHEN Process_Month_ IS NOT NULL AND Process_Month IS NULL THEN 'Process_Month' END, CASE WHEN Payment_Date_ IS NOT NULL AND Payment_Date IS NULL THEN 'Payment_Date' END, CASE WHEN Paid_Amount_ IS NOT NULL AND Paid_Amount IS NULL THEN 'Paid_Amount' END, CASE WHEN Qty_ IS NOT NULL AND Qty IS NULL THEN 'Qty' END, CASE WHEN Currency_ID_ IS NOT NULL AND Currency_ID IS NULL THEN 'Currency_ID' END, CASE WHEN Is_Capital_ IS NOT NULL AND Is_Capital IS NULL THEN 'Is_Capital' END], lambda name: name IS NOT NULL) AS unreadable
FROM typed
