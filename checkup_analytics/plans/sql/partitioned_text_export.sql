-- The lab table unchanged.
SELECT * FROM lab_results
