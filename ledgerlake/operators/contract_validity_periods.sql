-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH rows AS (
    SELECT load_date, c.company_id, c.company_version, c.branch_id, c.branch_version, c.contract_number, c.contract_year,
        1 AS customer_type, start_date, end_date, coalesce(partner_id, 0) AS partner_id
    FROM contract_snapshots c LEFT JOIN partner_snapshots p USING (load_date, company_id, company_version, branch_id, branch_version, contract_number, contract_year)
    UNION SELECT load_date, s.company_id, s.company_version, s.branch_id, s.branch_version, s.contract_number, s.contract_year,
        2, start_date, end_date, coalesce(partner_id, 0)
    FROM special_contract_snapshots s LEFT JOIN partner_snapshots p USING (load_date, company_id, company_version, branch_id, branch_version, contract_number, contract_year)),
dates AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS number FROM (SELECT DISTINCT load_date FROM rows) d),
runs AS (
    SELECT rows.*, number, number - row_number() OVER (PARTITION BY company_id, company_version, branch_id, branch_version, contract_number, contract_year,
        customer_type, start_date, end_date, partner_id ORDER BY number) AS run
    FROM rows JOIN dates USING (load_date)),
periods AS (
    SELECT company_id, company_version, branch_id, branch_version, contract_number, contract_year, customer_type, start_date, end_date, partner_id,
        min(load_date) AS valid_from, max(number) AS last
    FROM runs GROUP BY company_id, company_version, branch_id, branch_version, contract_number, contract_year, customer_type, start_date, end_date, partner_id, run)
SELECT p.* EXCLUDE (last), (d.load_date - 1)::DATE AS valid_to, d.load_date IS NULL AS is_current
FROM periods p LEFT JOIN dates d ON d.number = p.last + 1
