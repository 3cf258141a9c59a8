-- Customer dimension: silver customers with ERP birth date, gender fallback and country, keyed 1..N.
WITH c AS (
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
),
d AS (
  SELECT CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate > DATE '2026-12-31' THEN NULL ELSE bdate END AS bdate,
         CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
  FROM erp_cust_az12
),
l AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN country IS NULL OR trim(country, ' ') = '' THEN 'n/a'
              WHEN trim(country, ' ') = 'DE' THEN 'Germany'
              WHEN trim(country, ' ') IN ('US', 'USA') THEN 'United States'
              ELSE trim(country, ' ') END AS country
  FROM erp_loc_a101
),
dc AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name, c.cst_lastname AS last_name,
         l.country, c.cst_marital_status AS marital_status,
         CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
         d.bdate AS birthdate, c.cst_create_date AS create_date
  FROM c LEFT JOIN d ON d.cid = c.cst_key LEFT JOIN l ON l.cid = c.cst_key
)
SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
         last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST, gender NULLS FIRST,
         birthdate NULLS FIRST, create_date NULLS FIRST) AS customer_key, *
FROM dc
