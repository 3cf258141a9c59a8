-- One report row per silver table: rows written by its rebuild.
SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM (
  SELECT cst_id, cst_key,
         trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
         cst_create_date
  FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                 cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL
  ) WHERE rn = 1
)) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'crm_prd_info' AS table_name, (SELECT count(*) FROM (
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
)) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'crm_sales_details' AS table_name, (SELECT count(*) FROM (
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
)) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'erp_cust_az12' AS table_name, (SELECT count(*) FROM (
  SELECT CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate > DATE '2026-12-31' THEN NULL ELSE bdate END AS bdate,
         CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
  FROM erp_cust_az12
)) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'erp_loc_a101' AS table_name, (SELECT count(*) FROM (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN country IS NULL OR trim(country, ' ') = '' THEN 'n/a'
              WHEN trim(country, ' ') = 'DE' THEN 'Germany'
              WHEN trim(country, ' ') IN ('US', 'USA') THEN 'United States'
              ELSE trim(country, ' ') END AS country
  FROM erp_loc_a101
)) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, (SELECT count(*) FROM (
  SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
)) AS rows_written, 'ok' AS status
