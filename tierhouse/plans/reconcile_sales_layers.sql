-- Monthly sales in the raw, silver and gold layers side by side.
WITH parts AS (
  SELECT CASE WHEN sls_order_dt IS NULL OR sls_order_dt = 0 OR length(sls_order_dt::VARCHAR) <> 8 THEN NULL
              ELSE date_trunc('month', strptime(sls_order_dt::VARCHAR, '%Y%m%d'))::DATE END AS order_month,
         1 AS raw_lines, 0 AS fact_lines, coalesce(sls_sales, 0) AS raw_sales, 0 AS silver_sales, 0 AS fact_sales
  FROM crm_sales_details
  UNION ALL
  SELECT date_trunc('month', sls_order_dt)::DATE, 0, 0, 0, coalesce(sls_sales, 0), 0 FROM <<silver_sales>>
  UNION ALL
  SELECT date_trunc('month', order_date)::DATE, 0, 1, 0, 0, coalesce(sales_amount, 0) FROM <<fact_sales>>
)
SELECT order_month, sum(raw_lines) AS raw_lines, sum(fact_lines) AS fact_lines, sum(fact_lines) - sum(raw_lines) AS extra_lines,
       sum(raw_sales) AS raw_sales, sum(silver_sales) AS silver_sales, sum(fact_sales) AS fact_sales
FROM parts GROUP BY order_month
