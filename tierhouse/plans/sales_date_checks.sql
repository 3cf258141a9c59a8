-- Raw sales lines breaking each date rule.
SELECT 'order_date_invalid' AS rule, count(*) FILTER (WHERE NOT (sls_order_dt IS NOT NULL AND sls_order_dt <> 0 AND length(sls_order_dt::VARCHAR) = 8 AND try_strptime(sls_order_dt::VARCHAR, '%Y%m%d') IS NOT NULL)) AS rows FROM crm_sales_details
UNION ALL SELECT 'ship_date_invalid', count(*) FILTER (WHERE NOT (sls_ship_dt IS NOT NULL AND sls_ship_dt <> 0 AND length(sls_ship_dt::VARCHAR) = 8 AND try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d') IS NOT NULL)) FROM crm_sales_details
UNION ALL SELECT 'due_date_invalid', count(*) FILTER (WHERE NOT (sls_due_dt IS NOT NULL AND sls_due_dt <> 0 AND length(sls_due_dt::VARCHAR) = 8 AND try_strptime(sls_due_dt::VARCHAR, '%Y%m%d') IS NOT NULL)) FROM crm_sales_details
UNION ALL SELECT 'ship_before_order', count(*) FILTER (WHERE (sls_order_dt IS NOT NULL AND sls_order_dt <> 0 AND length(sls_order_dt::VARCHAR) = 8 AND try_strptime(sls_order_dt::VARCHAR, '%Y%m%d') IS NOT NULL) AND (sls_ship_dt IS NOT NULL AND sls_ship_dt <> 0 AND length(sls_ship_dt::VARCHAR) = 8 AND try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d') IS NOT NULL) AND sls_ship_dt < sls_order_dt) FROM crm_sales_details
UNION ALL SELECT 'due_before_order', count(*) FILTER (WHERE (sls_order_dt IS NOT NULL AND sls_order_dt <> 0 AND length(sls_order_dt::VARCHAR) = 8 AND try_strptime(sls_order_dt::VARCHAR, '%Y%m%d') IS NOT NULL) AND (sls_due_dt IS NOT NULL AND sls_due_dt <> 0 AND length(sls_due_dt::VARCHAR) = 8 AND try_strptime(sls_due_dt::VARCHAR, '%Y%m%d') IS NOT NULL) AND sls_due_dt < sls_order_dt) FROM crm_sales_details
UNION ALL SELECT 'due_before_ship', count(*) FILTER (WHERE (sls_ship_dt IS NOT NULL AND sls_ship_dt <> 0 AND length(sls_ship_dt::VARCHAR) = 8 AND try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d') IS NOT NULL) AND (sls_due_dt IS NOT NULL AND sls_due_dt <> 0 AND length(sls_due_dt::VARCHAR) = 8 AND try_strptime(sls_due_dt::VARCHAR, '%Y%m%d') IS NOT NULL) AND sls_due_dt < sls_ship_dt) FROM crm_sales_details
