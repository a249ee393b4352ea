-- Months missing inside each product's stretch.
WITH s AS (SELECT product, MIN(report_month) AS lo, MAX(report_month) AS hi FROM monthly_revenue GROUP BY product),
m AS (SELECT product, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS missing_month FROM s)
SELECT product, missing_month FROM m
WHERE NOT EXISTS (SELECT 1 FROM monthly_revenue r WHERE r.product = m.product AND r.report_month = m.missing_month)
