-- The lab table unchanged: it holds only text, int and bigint columns.
SELECT * FROM lab_results
