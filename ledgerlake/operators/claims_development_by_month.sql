-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH payments AS (
    SELECT TRY_CAST(trim(Claim_Number, ' ') AS BIGINT) AS claim, TRY_CAST(trim(Currency_ID, ' ') AS INTEGER) AS currency_id,
        CAST(trim(Process_Month, ' ') AS INTEGER) AS process_month,
        CASE WHEN regexp_full_match(trim(Paid_Amount, ' '), '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)([.][0-9]{1,2})?')
            THEN TRY_CAST(replace(trim(Paid_Amount, ' '), ',', '') AS DECIMAL(18,2)) END AS paid
    FROM proc_claim_payments
    WHERE upper(trim(Payment_Status, ' ')) = 'PAID' AND regexp_full_match(trim(Process_Month, ' '), '[0-9]{4}(0[1-9]|1[0-2])')),
numbered AS (
    SELECT *, process_month // 100 * 12 + process_month % 100 - 1 AS month FROM payments WHERE claim IS NOT NULL),
dated AS (SELECT *, min(month) OVER (PARTITION BY claim, currency_id) AS origin, max(month) OVER () AS latest FROM numbered),
origins AS (SELECT currency_id, origin, latest, count(DISTINCT claim) AS claims FROM dated GROUP BY ALL),
triangle AS (SELECT *, unnest(range(latest - origin + 1)) AS development FROM origins)
SELECT t.currency_id, (t.origin // 12 * 100 + t.origin % 12 + 1)::INT AS origin_month, t.development::INT AS development, t.claims,
    count(d.claim) AS payments, sum(d.paid) AS paid_to_date
FROM triangle t LEFT JOIN dated d ON d.currency_id IS NOT DISTINCT FROM t.currency_id AND d.origin = t.origin AND d.month - d.origin <= t.development
GROUP BY ALL
