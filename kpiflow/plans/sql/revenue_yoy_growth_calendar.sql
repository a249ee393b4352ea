-- Growth against the same calendar month one year earlier.
WITH p AS (SELECT DISTINCT product, report_month, revenue FROM monthly_revenue)
SELECT r.product, r.report_month, r.revenue, p.revenue AS prev_year_revenue,
       ROUND((r.revenue - p.revenue) / NULLIF(p.revenue, 0) * 100, 2) AS yoy_growth_pct
FROM monthly_revenue r JOIN p ON r.product = p.product AND p.report_month = r.report_month - INTERVAL 12 MONTH
WHERE p.revenue IS NOT NULL
