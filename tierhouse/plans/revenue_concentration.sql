-- Revenue share of the largest customer and of the top one percent of customers.
WITH s AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         CASE WHEN sls_order_dt IS NULL OR sls_order_dt = 0 OR length(sls_order_dt::VARCHAR) <> 8 THEN NULL
              ELSE strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_order_dt,
         CASE WHEN sls_ship_dt IS NULL OR sls_ship_dt = 0 OR length(sls_ship_dt::VARCHAR) <> 8 THEN NULL
              ELSE strptime(sls_ship_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_ship_dt,
         CASE WHEN sls_due_dt IS NULL OR sls_due_dt = 0 OR length(sls_due_dt::VARCHAR) <> 8 THEN NULL
              ELSE strptime(sls_due_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_due_dt,
         CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
              THEN sls_quantity * abs(sls_price) ELSE sls_sales END::INTEGER AS sls_sales,
         sls_quantity,
         CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales // nullif(sls_quantity, 0)
              ELSE sls_price END::INTEGER AS sls_price
  FROM crm_sales_details
), per AS (
  SELECT sls_cust_id, coalesce(sum(sls_sales), 0)::BIGINT AS revenue FROM s WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, sls_cust_id) AS rk, count(*) OVER () AS n FROM per)
SELECT count(*) AS customers, sum(revenue)::BIGINT AS total_revenue,
       max(sls_cust_id) FILTER (WHERE rk = 1) AS top_customer_id,
       CASE WHEN sum(revenue) <> 0 THEN (sum(revenue) FILTER (WHERE rk = 1))::DOUBLE / sum(revenue) END AS top_customer_share,
       CASE WHEN sum(revenue) <> 0 THEN (sum(revenue) FILTER (WHERE rk <= ceil(0.01 * n)))::DOUBLE / sum(revenue) END AS top_1pct_share
FROM ranked
