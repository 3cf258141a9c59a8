-- Raw customer rows with their violations of declared widths, id range and required columns.
SELECT *, list_filter([
    CASE WHEN cst_id IS NULL THEN 'cst_id:missing' END,
    CASE WHEN cst_id < -2147483648 OR cst_id > 2147483647 THEN 'cst_id:out_of_range' END,
    CASE WHEN cst_key IS NULL THEN 'cst_key:missing' END,
    CASE WHEN length(cst_key) > 20 THEN 'cst_key:too_long' END,
    CASE WHEN cst_firstname IS NULL THEN 'cst_firstname:missing' END,
    CASE WHEN length(cst_firstname) > 30 THEN 'cst_firstname:too_long' END,
    CASE WHEN cst_lastname IS NULL THEN 'cst_lastname:missing' END,
    CASE WHEN length(cst_lastname) > 30 THEN 'cst_lastname:too_long' END,
    CASE WHEN cst_marital_status IS NULL THEN 'cst_marital_status:missing' END,
    CASE WHEN length(cst_marital_status) > 10 THEN 'cst_marital_status:too_long' END,
    CASE WHEN cst_gndr IS NULL THEN 'cst_gndr:missing' END,
    CASE WHEN length(cst_gndr) > 10 THEN 'cst_gndr:too_long' END,
    CASE WHEN cst_create_date IS NULL THEN 'cst_create_date:missing' END], lambda x: x IS NOT NULL) AS violations
FROM crm_cust_info
