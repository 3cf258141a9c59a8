-- Raw rows behind repeated customer ids, plus rows with no id.
SELECT * FROM crm_cust_info
WHERE cst_id IS NULL OR cst_id IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1)
