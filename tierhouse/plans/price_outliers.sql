-- Lines whose price is more than half the product's lower median price away from it.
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
), l AS (
  SELECT * FROM s WHERE sls_prd_key IS NOT NULL AND sls_price > 0
), r AS (
  SELECT sls_prd_key, sls_price, row_number() OVER (PARTITION BY sls_prd_key ORDER BY sls_price) AS pos,
         count(*) OVER (PARTITION BY sls_prd_key) AS n FROM l
), m AS (
  SELECT sls_prd_key, min(sls_price) AS median_price FROM r WHERE pos = ceil(n / 2.0) GROUP BY sls_prd_key
)
SELECT l.sls_ord_num AS order_number, l.sls_prd_key, l.sls_price AS price, m.median_price,
       (l.sls_price - m.median_price)::DOUBLE / m.median_price AS deviation
FROM l JOIN m USING (sls_prd_key)
WHERE abs(l.sls_price - m.median_price) > 0.5 * m.median_price
