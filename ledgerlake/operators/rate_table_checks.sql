-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
WITH pairs AS (
  SELECT currency_id, rate_month, COUNT(*) AS n, COUNT(*) FILTER (WHERE exchange_rate IS NULL) AS n_null,
    COUNT(*) FILTER (WHERE exchange_rate <= 0) AS n_non_positive
  FROM exchange_rates GROUP BY 1, 2
),
spans AS (SELECT currency_id, MIN(rate_month) AS lo, MAX(rate_month) AS hi FROM exchange_rates GROUP BY 1),
cal AS (
  SELECT currency_id, CAST(strftime(d, '%Y%m') AS INTEGER) AS rate_month
  FROM spans, LATERAL (SELECT unnest(generate_series(make_date(lo // 100, lo % 100, 1),
                                                    make_date(hi // 100, hi % 100, 1), INTERVAL 1 MONTH)) AS d)
)
SELECT currency_id, rate_month, 'repeated' AS issue, n AS rows FROM pairs WHERE n > 1
UNION ALL SELECT currency_id, rate_month, 'null_rate', n_null FROM pairs WHERE n_null > 0
UNION ALL SELECT currency_id, rate_month, 'non_positive', n_non_positive FROM pairs WHERE n_non_positive > 0
UNION ALL SELECT c.currency_id, c.rate_month, 'gap', 0 FROM cal c
  WHERE NOT EXISTS (SELECT 1 FROM exchange_rates r WHERE r.currency_id = c.currency_id AND r.rate_month = c.rate_month)
