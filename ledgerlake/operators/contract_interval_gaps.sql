-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH span AS (SELECT min(process_month) AS low, max(process_month) AS high FROM transaction_data),
months AS (
    SELECT y * 100 + m AS process_month, make_date(y, m, 1) AS first_day, last_day(make_date(y, m, 1)) AS last_day, y * 12 + m AS number
    FROM range(2000, 2100) ys(y), range(1, 13) ms(m), span WHERE y * 100 + m BETWEEN low AND high),
terms AS (
    SELECT company_id, company_version, branch_id, branch_version, contract_number, contract_year, start_date, end_date FROM contract_data
    UNION SELECT company_id, company_version, branch_id, branch_version, contract_number, contract_year, start_date, end_date FROM special_contract_data),
in_force AS (
    SELECT DISTINCT company_id, company_version, branch_id, branch_version, contract_number, contract_year, process_month, number
    FROM terms JOIN months ON start_date <= last_day AND (end_date IS NULL OR end_date >= first_day)
    WHERE end_date IS NULL OR end_date >= start_date),
booked AS (
    SELECT DISTINCT process_month, CASE WHEN transaction_nature IN ('IN', 'EX', 'OT')
        THEN (company_id, company_version, branch_id, branch_version, contract_number, contract_year)
        ELSE (original_company_id, original_company_version, original_branch_id, original_branch_version, original_contract_number, original_contract_year) END AS contract
    FROM transaction_data),
idle AS (
    SELECT *, number - row_number() OVER (PARTITION BY company_id, company_version, branch_id, branch_version, contract_number, contract_year ORDER BY number) AS run
    FROM in_force f WHERE NOT EXISTS (
        SELECT 1 FROM booked b WHERE b.process_month = f.process_month
            AND b.contract = (f.company_id, f.company_version, f.branch_id, f.branch_version, f.contract_number, f.contract_year)))
SELECT company_id, company_version, branch_id, branch_version, contract_number, contract_year,
    min(process_month)::INT AS first_month, max(process_month)::INT AS last_month, count(*)::INT AS months
FROM idle GROUP BY company_id, company_version, branch_id, branch_version, contract_number, contract_year, run
