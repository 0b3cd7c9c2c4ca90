-- DuckDB statement of what the job of this name returns; the raw tables are views under their own names.
SELECT product_id, product_number, product_year AS product_annum, product_name, category_id, subcategory_id, risk_class, tariff_code, base_premium, launched_at, is_active FROM product_info
