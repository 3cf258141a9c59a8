-- Raw product history profile per whole product key.
SELECT prd_key, count(*) AS versions, count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_in_source,
       count(*) FILTER (WHERE prd_end_dt < prd_start_dt) AS end_before_start,
       count(*) FILTER (WHERE prd_start_dt IS NULL) AS null_starts,
       count(*) FILTER (WHERE prd_start_dt IS NOT NULL AND ties > 1) AS start_ties
FROM (SELECT *, count(*) OVER (PARTITION BY prd_key, prd_start_dt) AS ties FROM crm_prd_info)
GROUP BY prd_key
