-- Sales matched to the product version valid on the order date.
WITH p AS (
  SELECT prd_id,
         replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
         substring(prd_key, 7) AS prd_key,
         prd_nm,
         coalesce(prd_cost, 0)::DECIMAL(18,0) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         prd_start_dt,
         (lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id) - 1) AS prd_end_dt
  FROM crm_prd_info
),
s AS (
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
)
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
       p.prd_id AS product_id, p.cat_id AS category_id, p.prd_cost AS product_cost,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM s LEFT JOIN p ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt
     AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
