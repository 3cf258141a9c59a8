-- Domain, target raw table and action for each distinct landed object version.
SELECT bucket, object_name, generation,
       CASE WHEN contains(lower(object_name), 'raw_crm') THEN 'crm' WHEN contains(lower(object_name), 'raw_erp') THEN 'erp' END AS domain,
       CASE WHEN contains(lower(object_name), 'raw_crm') THEN
              CASE WHEN contains(lower(object_name), 'cust_info') THEN 'crm_cust_info'
                   WHEN contains(lower(object_name), 'prd_info') THEN 'crm_prd_info'
                   WHEN contains(lower(object_name), 'sales_details') THEN 'crm_sales_details' END
            WHEN contains(lower(object_name), 'raw_erp') THEN
              CASE WHEN contains(lower(object_name), 'loc_a101') THEN 'erp_loc_a101'
                   WHEN contains(lower(object_name), 'cust_az12') THEN 'erp_cust_az12'
                   WHEN contains(lower(object_name), 'cat_g1v2') THEN 'erp_px_cat_g1v2' END END AS target_table,
       CASE WHEN NOT contains(lower(object_name), 'raw_crm') AND NOT contains(lower(object_name), 'raw_erp') THEN 'skip'
            WHEN target_table IS NULL THEN 'unrouted' ELSE 'load' END AS action
FROM (SELECT DISTINCT bucket, object_name, generation FROM file_arrivals)
