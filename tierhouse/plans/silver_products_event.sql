-- Product versions under the file-arrival rules: two lines plus 'Other', business names.
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS category_id,
       substring(prd_key, 7) AS product_key,
       prd_nm AS product_name,
       coalesce(prd_cost, 0)::BIGINT AS cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' ELSE 'Other' END AS product_line,
       prd_start_dt AS start_date,
       (lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id) - 1) AS prd_end_dt
FROM crm_prd_info
