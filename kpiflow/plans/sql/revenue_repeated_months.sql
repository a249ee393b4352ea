-- Product months on more than one row.
SELECT product, report_month, CAST(COUNT(*) AS BIGINT) AS copies FROM monthly_revenue
GROUP BY product, report_month HAVING COUNT(*) > 1
