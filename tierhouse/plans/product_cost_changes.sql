-- Cost of each product version against the previous version of the same whole raw key.
SELECT * FROM (
  SELECT prd_id, substring(prd_key, 7) AS product_number,
         replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, prd_start_dt,
         lag(coalesce(prd_cost, 0)) OVER w AS previous_cost,
         coalesce(prd_cost, 0)::DECIMAL(18,0) AS cost,
         (coalesce(prd_cost, 0) - lag(coalesce(prd_cost, 0)) OVER w)::DECIMAL(19,0) AS change
  FROM crm_prd_info
  WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id)
) WHERE previous_cost IS NOT NULL
