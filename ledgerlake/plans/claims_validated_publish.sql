-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH cleansed AS ({cleanse_claim_payments}
)
SELECT * EXCLUDE (unreadable) FROM cleansed
WHERE len(unreadable) = 0 AND Process_Month IN (
    SELECT Process_Month FROM cleansed GROUP BY Process_Month HAVING count(*) FILTER (len(unreadable) > 0) <= 0.03 * count(*))
