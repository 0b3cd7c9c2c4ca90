-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
SELECT 'Claim_Number' AS column_name, 'bigint' AS declared_type, COUNT(Claim_Number) AS non_null, COUNT(*) FILTER (WHERE Claim_Number IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Claim_Number, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Claim_Number, '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL) AS failures FROM proc_claim_payments
UNION ALL
SELECT 'Policy_Number' AS column_name, 'bigint' AS declared_type, COUNT(Policy_Number) AS non_null, COUNT(*) FILTER (WHERE Policy_Number IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Policy_Number, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Policy_Number, '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL) AS failures FROM proc_claim_payments
UNION ALL
SELECT 'Process_Month' AS column_name, 'int' AS declared_type, COUNT(Process_Month) AS non_null, COUNT(*) FILTER (WHERE Process_Month IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Process_Month, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Process_Month, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) AS failures FROM proc_claim_payments
UNION ALL
SELECT 'Payment_Date' AS column_name, 'date' AS declared_type, COUNT(Payment_Date) AS non_null, COUNT(*) FILTER (WHERE Payment_Date IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Payment_Date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(Payment_Date, '^\s+|\s+$', '', 'g') AS DATE) END) IS NULL) AS failures FROM proc_claim_payments
UNION ALL
SELECT 'Paid_Amount' AS column_name, 'decimal(18,2)' AS declared_type, COUNT(Paid_Amount) AS non_null, COUNT(*) FILTER (WHERE Paid_Amount IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Paid_Amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(regexp_replace(Paid_Amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) IS NULL) AS failures FROM proc_claim_payments
UNION ALL
SELECT 'Qty' AS column_name, 'int' AS declared_type, COUNT(Qty) AS non_null, COUNT(*) FILTER (WHERE Qty IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Qty, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Qty, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) AS failures FROM proc_claim_payments
UNION ALL
SELECT 'Currency_ID' AS column_name, 'int' AS declared_type, COUNT(Currency_ID) AS non_null, COUNT(*) FILTER (WHERE Currency_ID IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(Currency_ID, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(Currency_ID, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) AS failures FROM proc_claim_payments
UNION ALL
SELECT 'Is_Capital' AS column_name, 'boolean' AS declared_type, COUNT(Is_Capital) AS non_null, COUNT(*) FILTER (WHERE Is_Capital IS NOT NULL AND (CASE WHEN lower(regexp_replace(Is_Capital, '^\s+|\s+$', '', 'g')) IN ('true', 't', 'yes', 'y', '1') THEN true WHEN lower(regexp_replace(Is_Capital, '^\s+|\s+$', '', 'g')) IN ('false', 'f', 'no', 'n', '0') THEN false END) IS NULL) AS failures FROM proc_claim_payments
UNION ALL
SELECT 'Payment_Status' AS column_name, 'string' AS declared_type, COUNT(Payment_Status) AS non_null, COUNT(*) FILTER (WHERE Payment_Status IS NOT NULL AND (Payment_Status) IS NULL) AS failures FROM proc_claim_payments
UNION ALL
SELECT 'Handler_Note' AS column_name, 'string' AS declared_type, COUNT(Handler_Note) AS non_null, COUNT(*) FILTER (WHERE Handler_Note IS NOT NULL AND (Handler_Note) IS NULL) AS failures FROM proc_claim_payments
