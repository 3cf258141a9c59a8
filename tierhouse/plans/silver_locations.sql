-- ERP locations: dashes removed from the id, country aliases and blanks normalised.
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN country IS NULL OR trim(country, ' ') = '' THEN 'n/a'
            WHEN trim(country, ' ') = 'DE' THEN 'Germany'
            WHEN trim(country, ' ') IN ('US', 'USA') THEN 'United States'
            ELSE trim(country, ' ') END AS country
FROM erp_loc_a101
