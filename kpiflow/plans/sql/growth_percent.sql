-- Month-over-month growth per product against the previous row.
WITH l AS (SELECT product, report_month, revenue,
                  LAG(revenue, 1) OVER (PARTITION BY product ORDER BY report_month) AS prev_revenue
           FROM monthly_revenue)
SELECT product, report_month, revenue, prev_revenue,
       ROUND((revenue - prev_revenue) / NULLIF(prev_revenue, 0) * 100, 2) AS growth_pct
FROM l WHERE prev_revenue IS NOT NULL
