-- Ten products with the highest positional year-over-year growth per month.
WITH l AS (SELECT product, report_month, revenue,
                  LAG(revenue, 12) OVER (PARTITION BY product ORDER BY report_month) AS prev
           FROM monthly_revenue),
g AS (SELECT product, report_month, ROUND((revenue - prev) / NULLIF(prev, 0) * 100, 2) AS yoy_growth_pct
      FROM l WHERE prev IS NOT NULL),
b AS (SELECT report_month, product, MAX(yoy_growth_pct) AS yoy_growth_pct FROM g
      WHERE yoy_growth_pct IS NOT NULL GROUP BY report_month, product),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY report_month ORDER BY yoy_growth_pct DESC, product) AS rank FROM b)
SELECT report_month, CAST(rank AS INTEGER) AS rank, product, yoy_growth_pct FROM r WHERE rank <= 10
