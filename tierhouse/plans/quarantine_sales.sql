-- Every raw sales line with the quality rules it breaks and its zone.
SELECT *, CASE WHEN len(reasons) > 0 THEN 'quarantine' ELSE 'curated' END AS zone FROM (
  SELECT *, list_filter([
      CASE WHEN sls_cust_id IS NULL OR sls_cust_id <= 0 THEN 'customer_missing' END,
      CASE WHEN NOT (sls_order_dt IS NOT NULL AND sls_order_dt <> 0 AND length(sls_order_dt::VARCHAR) = 8 AND try_strptime(sls_order_dt::VARCHAR, '%Y%m%d') IS NOT NULL) THEN 'order_date_invalid' END,
      CASE WHEN NOT (sls_ship_dt IS NOT NULL AND sls_ship_dt <> 0 AND length(sls_ship_dt::VARCHAR) = 8 AND try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d') IS NOT NULL) THEN 'ship_date_invalid' END,
      CASE WHEN NOT (sls_due_dt IS NOT NULL AND sls_due_dt <> 0 AND length(sls_due_dt::VARCHAR) = 8 AND try_strptime(sls_due_dt::VARCHAR, '%Y%m%d') IS NOT NULL) THEN 'due_date_invalid' END,
      CASE WHEN (sls_order_dt IS NOT NULL AND sls_order_dt <> 0 AND length(sls_order_dt::VARCHAR) = 8 AND try_strptime(sls_order_dt::VARCHAR, '%Y%m%d') IS NOT NULL) AND (sls_ship_dt IS NOT NULL AND sls_ship_dt <> 0 AND length(sls_ship_dt::VARCHAR) = 8 AND try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d') IS NOT NULL) AND sls_ship_dt < sls_order_dt THEN 'ship_before_order' END,
      CASE WHEN sls_quantity IS NULL OR sls_quantity <= 0 THEN 'quantity_invalid' END,
      CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN 'price_invalid' END,
      CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                OR (sls_quantity IS NOT NULL AND sls_price IS NOT NULL AND sls_sales <> sls_quantity * abs(sls_price))
           THEN 'amount_invalid' END], lambda x: x IS NOT NULL) AS reasons
  FROM crm_sales_details)
