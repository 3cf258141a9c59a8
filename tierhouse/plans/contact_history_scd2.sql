-- One row per version of each customer's name and email, with its validity interval.
WITH c AS (
  WITH t AS (
    SELECT *, regexp_replace(full_name, '^[ \t]+|[ \t]+$', '', 'g') AS n, trim(registration_date, ' ') AS r
    FROM contact_records
  ), p AS (
    SELECT *, CASE WHEN regexp_full_match(r, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(r, '%Y-%m-%d')::DATE
                   WHEN regexp_full_match(r, '[0-9]{8}') THEN try_strptime(r, '%Y%m%d')::DATE END AS reg
    FROM t
  )
  SELECT customer_id::VARCHAR AS customer_id,
         CASE WHEN n <> '' THEN regexp_extract(n, '^([^ \t]+)', 1) END AS first_name,
         CASE WHEN n <> '' AND regexp_matches(n, '[ \t]') THEN regexp_extract(n, '(?s)^[^ \t]+[ \t]+(.*)$', 1) END AS last_name,
         lower(trim(email, ' ')) AS email,
         reg AS registration_date,
         ingestion_timestamp
  FROM p WHERE customer_id IS NOT NULL AND reg IS NOT NULL
), o AS (
  SELECT *, row_number() OVER w AS pos,
         lag(first_name) OVER w AS pf, lag(last_name) OVER w AS pl, lag(email) OVER w AS pe
  FROM c WHERE ingestion_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY ingestion_timestamp ASC NULLS FIRST, first_name ASC NULLS FIRST,
               last_name ASC NULLS FIRST, email ASC NULLS FIRST, registration_date ASC NULLS FIRST)
), s AS (
  SELECT * FROM o WHERE pos = 1 OR pf IS DISTINCT FROM first_name OR pl IS DISTINCT FROM last_name OR pe IS DISTINCT FROM email
)
SELECT customer_id, (row_number() OVER v)::INTEGER AS version, first_name, last_name, email,
       ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER v AS valid_to,
       lead(ingestion_timestamp) OVER v IS NULL AS is_current
FROM s WINDOW v AS (PARTITION BY customer_id ORDER BY pos)
