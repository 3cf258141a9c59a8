-- Product pairs bought together in at least 10 orders, with support, confidence and lift.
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
), b AS (
  SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS i FROM s WHERE sls_prd_key IS NOT NULL
), n AS (SELECT i, count(*) AS n FROM b GROUP BY i),
t AS (SELECT count(DISTINCT o) AS t FROM b),
p AS (
  SELECT x.i AS product_a, y.i AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.o = y.o AND x.i < y.i GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT p.product_a, p.product_b, p.orders_together, p.orders_together::DOUBLE / t.t AS support,
       p.orders_together::DOUBLE / na.n AS confidence_ab, p.orders_together::DOUBLE / nb.n AS confidence_ba,
       p.orders_together::DOUBLE * t.t / (na.n * nb.n) AS lift
FROM p CROSS JOIN t JOIN n na ON na.i = p.product_a JOIN n nb ON nb.i = p.product_b
