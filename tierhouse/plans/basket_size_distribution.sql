-- Orders and revenue by number of lines per order.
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
), per AS (SELECT sls_ord_num, count(*) AS basket_lines, sum(sls_sales) AS rev FROM s GROUP BY sls_ord_num)
SELECT basket_lines, count(*) AS orders, coalesce(sum(rev), 0)::BIGINT AS revenue FROM per GROUP BY basket_lines
