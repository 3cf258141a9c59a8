-- Distinct raw values of the coded columns, their row counts and the labels the batch rules give them.
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS raw_value, count(*) AS rows,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS label
FROM crm_cust_info GROUP BY cst_marital_status
UNION ALL
SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, count(*),
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END
FROM crm_cust_info GROUP BY cst_gndr
UNION ALL
SELECT 'crm_prd_info', 'prd_line', prd_line, count(*),
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END
FROM crm_prd_info GROUP BY prd_line
UNION ALL
SELECT 'erp_cust_az12', 'gen', gen, count(*),
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END
FROM erp_cust_az12 GROUP BY gen
UNION ALL
SELECT 'erp_loc_a101', 'country', country, count(*),
       CASE WHEN country IS NULL OR trim(country, ' ') = '' THEN 'n/a'
            WHEN trim(country, ' ') = 'DE' THEN 'Germany'
            WHEN trim(country, ' ') IN ('US', 'USA') THEN 'United States'
            ELSE trim(country, ' ') END
FROM erp_loc_a101 GROUP BY country
