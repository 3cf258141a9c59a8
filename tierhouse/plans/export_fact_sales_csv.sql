-- The exported sales fact, as read back.
SELECT * FROM <<fact_sales>>
