-- Product dimension: current versions with their category, keyed 1..N.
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
k AS (
  SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
),
dp AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
         k.cat AS category, k.subcat AS subcategory, k.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
         p.prd_start_dt AS start_date
  FROM p LEFT JOIN k ON k.id = p.cat_id WHERE p.prd_end_dt IS NULL
)
SELECT row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
         product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
         maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST) AS product_key, product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost, product_line, start_date
FROM dp
